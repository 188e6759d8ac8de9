"""Approximate nearest neighbours by collision counting over sorted projections.

Vectors get one more component that makes all of them equally long, so the largest inner product
is the smallest distance. Every block of vectors is indexed by random projections, each a sorted array.
A query opens a window around its own projection in every array; the windows widen step by step,
and a vector that lies in enough of them is verified by its exact inner product. Widening ends when the
verified share of the block is reached. Query blocks meet vector blocks in separate tasks, and a
window function merges the blocks' results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.llm.storage import settle

PROJECTIONS = 64
#: A vector is verified once it lies in this share of the query's windows.
THRESHOLD = 0.75
#: Windows first reach this far (in standard deviations of a projection) and widen by this factor.
FIRST_REACH, WIDER = 0.85, 1.15
#: A query's windows stop once this share of a block is verified, and at least so many vectors per result.
VERIFIED, LEAST_VERIFIED = 0.2, 25
BLOCK_ROWS, QUERY_ROWS = 16_384, 1_024


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor zero and holds finite numbers only; one row per id."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def search_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, longest: float,
                 nearest: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest rows of a block for each query: query id, row id and exact inner product."""
    n, width = rows.shape
    aim = np.random.default_rng(seed).standard_normal((width + 1, PROJECTIONS))
    rest = np.sqrt(np.maximum(longest ** 2 - (rows ** 2).sum(1), 0))
    shadow = (rows @ aim[:-1] + rest[:, None] * aim[-1]).T
    order = np.argsort(shadow, axis=1)
    arrays = np.take_along_axis(shadow, order, axis=1)
    own = (queries * (longest / np.linalg.norm(queries, axis=1))[:, None]) @ aim[:-1]
    enough, wanted = int(np.ceil(THRESHOLD * PROJECTIONS)), min(n, max(LEAST_VERIFIED * nearest, int(VERIFIED * n)))
    reach, windows = FIRST_REACH * longest, []

    def window(step: int) -> np.ndarray:
        """First and last position of all queries' windows in every array, after ``step`` widenings."""
        while len(windows) <= step:
            far = reach * WIDER ** len(windows)
            windows.append(np.array([[np.searchsorted(a, x - far), np.searchsorted(a, x + far)] for a, x in zip(arrays, own.T)]))
        return windows[step]

    out = []
    for q in range(len(queries)):
        counts, step = np.zeros(n, np.int64), 0
        while True:
            left, right = window(step)[:, :, q].T
            if step:
                inner_left, inner_right = window(step - 1)[:, :, q].T
                new = [o[i:j] for o, i, j in zip(order, left.tolist(), inner_left.tolist())] + [o[i:j] for o, i, j in zip(order, inner_right.tolist(), right.tolist())]
            else:
                new = [o[i:j] for o, i, j in zip(order, left.tolist(), right.tolist())]
            counts += np.bincount(np.concatenate(new), minlength=n)
            close = np.flatnonzero(counts >= enough)
            if len(close) >= wanted or (right - left).min() == n:
                break
            step += 1
        close = close[ids[close] != query_ids[q]]
        score = rows[close] @ queries[q]
        best = np.lexsort((ids[close], -score))[:nearest]
        out.append((np.full(len(best), query_ids[q]), ids[close[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 20) -> DataFrame:
    """The ``nearest`` vectors with the largest inner product found for every query.

    Both tables have ``id`` and ``vector`` (an array of numbers). Returns ``query_id``, ``rank`` (from 1), ``id``
    and ``score``, ties to the smaller id; a query never finds its own id. Rows with a null id and
    null, zero or non-finite vectors take no part; a repeated id counts once, with its smallest
    vector; a shorter vector counts as filled up with zeros. Empty tables give an empty result.
    """
    vectors, queries = settle(usable(vectors)), settle(usable(queries))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2))
    n, longest, width = vectors.agg(F.count("id"), F.max(length), F.max(F.size("vector"))).first()
    blocks, parts = max(1, -(-n // BLOCK_ROWS)), max(1, -(-queries.count() // QUERY_ROWS))
    width = max(width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    data = vectors.withColumn("block", block(blocks)).withColumn("part", every(parts))
    asked = queries.withColumn("part", block(parts)).withColumn("block", every(blocks))

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), width))
        for i, v in enumerate(column):
            out[i, :len(v)] = v
        return out

    def found(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        hits = search_block(rows["id"].to_numpy(), matrix(rows["vector"]), asked["id"].to_numpy(), matrix(asked["vector"]),
                            longest, nearest)
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), hits)))

    hits = (data.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
            .applyInPandas(found, "query_id long, id long, score double"))
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (hits.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "id", "score"))
