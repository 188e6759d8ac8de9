"""Ask, for keys found in chunks of documents, which of them also occur elsewhere in the corpus.

Documents are dealt into chunks of some megabytes. A chunk sends each of its distinct keys once, as
arrays, to the shard that keeps the key; the shard sends back those that occur more than once
overall. So the hottest key costs one entry per chunk, however many documents share it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.storage import settle

CHUNK = "chunk_of_texts"
#: Text whose keys one shard keeps.
SHARD_BYTES = 48 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def chunked(docs: DataFrame, chunk_bytes: int, shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """The documents with the number of their chunk, and how many shards suit a corpus of this size.

    The chunk follows from id and text alone, so every pass over the documents deals them alike.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = int(size // chunk_bytes) + 1
    return docs.withColumn(CHUNK, F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))), int(size // shard_bytes) + 1


def window_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive items (uint64), from hashes of doubling lengths."""
    power, size, out, done = items, 1, None, 0
    while True:
        if length & size:
            if out is None:
                out, done = power, size
            else:
                n = max(0, len(items) - done - size + 1)
                out, done = _join(out[:n], power[done:done + n], done), done + size
        if size * 2 > length:
            return out
        n = max(0, len(power) - size)
        power, size = _join(power[:n], power[size:size + n], size), size * 2


def _join(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * size) + right
    return (mixed ^ (mixed >> np.uint64(32))) * _ODD


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys.view(np.uint64) * _ODD) >> np.uint64(33)).astype(np.int64) % shards


def by_shard(chunk: int, shard: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each shard that occurs in ``shard``, with its share of every column as a list."""
    order = np.argsort(shard, kind="stable")
    there, starts = np.unique(shard[order], return_index=True)
    ends = pa.array(np.append(starts, len(shard)), pa.int32())
    lists = {name: pa.ListArray.from_arrays(ends, pa.array(values[order])) for name, values in columns.items()}
    return pa.table({"chunk": np.full(len(there), chunk), "shard": there} | lists)


def question(chunk: int, keys: np.ndarray, shards: int) -> pa.Table:
    """Rows that ask about the chunk's keys, for shards that keep any; a key that the chunk has twice is known to repeat."""
    keys, counts = np.unique(keys.view(np.int64), return_counts=True)
    return by_shard(chunk, shard_of(keys, shards), {"keys": keys, "many": counts > 1})


QUESTION = "chunk long, shard long, keys array<long>, many array<boolean>"


def repeated(asked: DataFrame) -> DataFrame:
    """For every chunk the asked keys that occur more than once over all chunks: rows of (chunk, keys)."""

    def answer(rows: pa.Table) -> pa.Table:
        lists = rows["keys"].combine_chunks()
        keys, many = np.asarray(lists.flatten()), np.asarray(rows["many"].combine_chunks().flatten())
        ends = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))])
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        twice = many.copy()
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        kept = np.concatenate([[0], np.cumsum(twice)])[ends]
        return pa.table({"chunk": rows["chunk"], "keys": pa.ListArray.from_arrays(pa.array(kept, pa.int32()), pa.array(keys[twice]))})

    return settle(asked.groupBy("shard").applyInArrow(answer, "chunk long, keys array<long>"))


def all_keys(answers: pa.Table) -> np.ndarray:
    """The sorted keys of one chunk's answers."""
    return np.sort(np.asarray(answers["keys"].combine_chunks().flatten(), np.int64)) if len(answers) else np.zeros(0, np.int64)


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(keys), bool)
    keys = keys.view(np.int64)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
