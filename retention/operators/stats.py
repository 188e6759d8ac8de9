"""Exact order statistics computed with the distributed rank kernel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.operators.attach import attach
from retention.operators.ranking import rank_rows


def exact_median(long: DataFrame, group_cols: Sequence[str], value_col: str, id_col: str,
                 out_col: str = "median", **rank_opts) -> DataFrame:
    """Exact median per group (mean of the two middle values for even counts), NULLs ignored.

    Values are ranked per group with the bucketed rank kernel, so no group is gathered in
    one task the way an exact ``percentile`` aggregate gathers it.
    """
    g = list(group_cols)
    vals = long.where(F.col(value_col).isNotNull()).select(*g, value_col, id_col)
    ranked = rank_rows(vals, g, [(value_col, False), (id_col, False)], **rank_opts)
    n = vals.groupBy(*g).agg(F.count(F.lit(1)).alias("_m"))
    lo = F.floor((F.col("_m") + 1) / 2)
    hi = F.ceil((F.col("_m") + 1) / 2)
    picked = attach(ranked, n, g)
    mid = picked.where((F.col("rank") == lo) | (F.col("rank") == hi))
    return mid.groupBy(*g).agg(F.avg(value_col).alias(out_col))
