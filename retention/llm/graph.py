"""Connected components of a link table, as Spark joins, and of links inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.storage import settle


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has the node columns ``a`` and ``b``; the result has ``node`` and ``root``. Every pass links each
    node's neighbours to its smallest one, first the larger and then the smaller neighbours, which
    halves the distances to the root; the link table never grows, and each pass is written to the
    shared checkpoint folder.
    """
    links = settle(_larger_first(links))
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _larger_first(links.select(F.col("b").alias("a"), F.col("a").alias("b"))
                              .join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = settle(_larger_first(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                                          .union(least.select("a", F.col("m").alias("b")))))
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _larger_first(links: DataFrame) -> DataFrame:
    return (links.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _state(links: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking items a[i] and b[i]: each item gets the smallest label of its component."""
    while True:
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            return labels
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        low = np.minimum(x, y)
        np.minimum.at(labels, x, low)
        np.minimum.at(labels, y, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
