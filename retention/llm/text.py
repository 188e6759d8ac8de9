"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 4 << 20


def crc_fold(key: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of the key's decimal text, modulo ``folds``; a null key is fold 0."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def byte_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut a batch of strings so that each slice holds about ``limit`` bytes (a longer text is a slice of its own)."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0))
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(at, to - at)
        at = to


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after the other (null: empty), and the n + 1 offsets of the texts."""
    parts = [b"" if t is None else t for t in texts.cast(pa.binary()).to_pylist()]
    ends = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) for p in parts], out=ends[1:])
    return np.frombuffer(b"".join(parts), np.uint8), ends


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers start .. start + length - 1 of every pair, concatenated."""
    lengths = lengths.astype(np.int64)
    total = int(lengths.sum())
    ahead = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts.astype(np.int64) - ahead, lengths)


def table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
