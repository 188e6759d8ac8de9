"""Compress vectors to a few bytes: every part of a vector becomes the number of its codebook's nearest entry.

Vectors are kept as flat chunks: integers, sorted along a Hilbert curve within each part and cut into blocks
that store their bounding box and sum. An entry farther from a box at its nearest point than another
entry is at its farthest cannot be nearest to anything inside. So boxes leave each block a short list of entries,
and only these are compared with the block's vectors, in exact integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention.session import cut_lineage

CHUNK_ROWS, BLOCK_ROWS = 8192, 64
_PARTS = ("order", "values", "low", "high", "sums")
_FLAT = pa.list_(pa.struct([(name, pa.binary()) for name in _PARTS]))
_PART = T.ArrayType(T.StructType([T.StructField(name, T.BinaryType()) for name in _PARTS]))


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Order of the points (integer rows) along a Hilbert curve of 64 bits through their bounding box."""
    axes = min(points.shape[1], 64)
    if not len(points) or not axes:
        return np.arange(len(points))
    bits = 64 // axes
    low, high = points.min(axis=0), points.max(axis=0)
    cell = (points - low)[:, :axes] / (high - low + 1.0)[:axes]
    x = [np.minimum(cell[:, i] * 2.0 ** bits, 2.0 ** bits - 1).astype(np.uint64) for i in range(axes)]
    # From the coarsest bit on, every quadrant is turned so that the curve enters and leaves it at its neighbours.
    for bit in range(bits - 1, 0, -1):
        below = np.uint64((1 << bit) - 1)
        for i in range(axes):
            upper = (x[i] >> np.uint64(bit) & np.uint64(1)).astype(bool)
            swapped = np.where(upper, np.uint64(0), (x[0] ^ x[i]) & below)
            x[0] = np.where(upper, x[0] ^ below, x[0] ^ swapped)
            x[i] = x[i] ^ swapped if i else x[0]
    for i in range(1, axes):
        x[i] = x[i] ^ x[i - 1]
    odd = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, 0, -1):
        odd ^= np.where(x[-1] >> np.uint64(bit) & np.uint64(1), np.uint64((1 << bit) - 1), np.uint64(0))
    key = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << np.uint64(1) | ((x[i] ^ odd) >> np.uint64(bit) & np.uint64(1))
    return np.argsort(key, kind="stable")


def flat_part(points: np.ndarray) -> dict[str, bytes]:
    """One part of a chunk's vectors: sorted along the curve, with box and sum of every block."""
    order = hilbert_order(points)
    values = points[order]
    firsts = np.arange(0, len(values), BLOCK_ROWS)
    boxes = [f.reduceat(values, firsts, axis=0) for f in (np.minimum, np.maximum, np.add)]
    return dict(zip(_PARTS, (a.tobytes() for a in (order, values, *boxes))))


def nearest_entries(part: dict[str, bytes], book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For a flat part: the entry of every row in the curve's order (ties: the lower one), the rows, counts and sums by entry."""
    order, values, low, high, sums = (np.frombuffer(part[name], np.int64) for name in _PARTS)
    values, low, high, sums = (a.reshape(-1, book.shape[1]) for a in (values, low, high, sums))
    # Doubles are exact up to 2^53; beyond, Python's own integers take over.
    widest = 2.0 * book.shape[1] * max(float(np.abs(high).max()), float(np.abs(low).max()), float(np.abs(book).max())) ** 2
    kind = np.float64 if 4 * widest < 2 ** 53 else object
    entries, box = book.astype(kind), (low.astype(kind)[:, None], high.astype(kind)[:, None])
    inside = np.maximum(np.maximum(box[0] - entries, entries - box[1]), 0)
    across = np.maximum(np.abs(entries - box[0]), np.abs(box[1] - entries))
    possible = (inside * inside).sum(axis=2) <= (across * across).sum(axis=2).min(axis=1)[:, None]
    squares, exact = (entries * entries).sum(axis=1), values.astype(kind)
    chosen = np.zeros(len(values), np.int64)
    counts, totals = np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)
    for i, first in enumerate(range(0, len(values), BLOCK_ROWS)):
        short = np.flatnonzero(possible[i])
        rows = slice(first, min(first + BLOCK_ROWS, len(values)))
        if len(short) == 1:
            chosen[rows] = short[0]
            counts[short[0]] += rows.stop - first
            totals[short[0]] += sums[i]
            continue
        own = short[np.argmin(squares[short] - 2 * (exact[rows] @ entries[short].T), axis=1)]
        chosen[rows] = own
        np.add.at(counts, own, 1)
        np.add.at(totals, own, values[rows])
    return chosen, order, counts, totals


def _flat(df: DataFrame, vector: str, size: int, parts: int, scale: int) -> DataFrame:
    """Flat chunks of the vectors, each with the other columns of its rows."""
    others = T.StructType([f for f in df.schema if f.name != vector])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                rows = batch.slice(at, CHUNK_ROWS)
                x = np.floor(np.asarray(pc.list_flatten(rows[vector]), np.float64).reshape(-1, size) * scale).astype(np.int64)
                flat = [flat_part(np.ascontiguousarray(p)) for p in np.split(x, parts, axis=1)]
                rest = rows.drop_columns([vector])
                own = pa.StructArray.from_arrays(rest.columns, fields=list(rest.schema))
                yield pa.record_batch({"rows": pa.ListArray.from_arrays([0, len(rest)], own), "parts": pa.array([flat], _FLAT)})

    schema = T.StructType([T.StructField("rows", T.ArrayType(others)), T.StructField("parts", _PART)])
    return df.mapInArrow(chunks, schema)


def _sums(flat: DataFrame, books: np.ndarray) -> DataFrame:
    """Count and componentwise sum of the vectors' parts nearest to every entry, one row each."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for chunk in batch["parts"]:
                for i, part in enumerate(chunk.as_py()):
                    _, _, n, s = nearest_entries(part, books[i])
                    counts[i] += n
                    totals[i] += s
        part, entry = np.nonzero(counts)
        yield pa.record_batch({"part": part, "entry": entry, "n": counts[part, entry],
                               "total": pa.array(list(totals[part, entry]), pa.list_(pa.int64()))})

    found = flat.select("parts").mapInArrow(summed, "part long, entry long, n long, total array<long>")
    return found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(books.shape[2])]).alias("total"))


def compress(df: DataFrame, vector: str = "vector", key: str = "id", parts: int = 4, entries: int = 256,
             rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Replace every vector by its ``code``, one entry number per part, and return the codebooks as well.

    Components become integers, ``floor(scale * x)``. A codebook starts as that part of the vectors with the
    ``entries`` smallest keys (ties by the vectors themselves) and is improved ``rounds`` times: all parts are assigned to their
    nearest entry, ties to the lower number, and entries become the floor of their parts' mean. ``error`` is the
    squared distance between a vector and what its code stands for.

    Rows take no part if their vector is null, holds a null or non-finite component or has another length
    than the first vector. Repeated rows stay and count each. Without vectors the result and the codebooks
    (an array of part, entry and position) are empty. Columns named like the results are replaced. Up to ``parts * entries`` sums reach the driver.
    """
    df = df.drop("code", "error")
    x = F.col(vector).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    df = df.withColumn(vector, x).where(F.col(vector).isNotNull() & sound)
    order = [F.col(key).asc_nulls_last(), vector]
    size = len((df.orderBy(*order).select(vector).first() or [[]])[0])
    if size % parts:
        raise ValueError(f"{parts} parts need vectors whose length is a multiple of it, not {size}")
    df = df.where((F.size(vector) == size) & (F.size(vector) > 0))
    first = df.orderBy(*order).select(vector).limit(entries).collect()
    start = np.floor(np.array([r[0] for r in first], np.float64).reshape(len(first), size) * scale).astype(np.int64)
    books = np.stack(np.split(start, parts, axis=1))
    flat = cut_lineage(_flat(df, vector, size, parts, scale))
    for _ in range(rounds if size else 0):
        books = books.copy()
        for r in _sums(flat, books).collect():
            books[r.part, r.entry] = [t // r.n for t in r.total]
    schema = T.StructType([f for f in df.schema if f.name != vector]).add("code", T.ArrayType(T.IntegerType())).add("error", T.LongType())

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in zip(batch["rows"], batch["parts"]):
                codes, error = np.zeros((len(rows), parts), np.int32), np.zeros(len(rows), np.int64)
                for i, part in enumerate(chunk.as_py()):
                    own, order, _, _ = nearest_entries(part, books[i])
                    apart = np.frombuffer(part["values"], np.int64).reshape(len(own), -1) - books[i][own]
                    codes[order, i] = own
                    error[order] += (apart * apart).sum(axis=1)
                out = pa.RecordBatch.from_struct_array(rows.values)
                yield (out.append_column("code", pa.array(list(codes), pa.list_(pa.int32())))
                       .append_column("error", pa.array(error)))

    return flat.mapInArrow(coded, schema), books
