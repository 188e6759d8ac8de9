"""Intermediate results in the shared checkpoint folder, and memory of Python workers."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame

from retention.session import cut_lineage

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and free the shuffle files that led to it.

    Later steps read the checkpoint, so executors need not keep what was shuffled for it.
    """
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, "false")
    conf.set(_FREE_SHUFFLES, "true")
    try:
        # The setting applies to queries that are planned after it.
        return cut_lineage(df.select("*"))
    finally:
        conf.set(_FREE_SHUFFLES, before)


def tidy[T](result: T) -> T:
    """Give the system back what the function that made ``result`` has freed.

    Python workers outlive their stage, and would otherwise hold that memory beside the next stages.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)
    return result
