"""Null-aware arithmetic used by the feature and metric jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """num / max(den, 1); NULL when either side is NULL (denominator floored, not nulled)."""
    return F.when(num.isNotNull() & den.isNotNull(),
                  num.cast("double") / F.greatest(den.cast("double"), F.lit(1.0)))


def clip(c: Column, lo, hi) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (plain least/greatest would skip the NULL)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def log1p_pos(c: Column) -> Column:
    """ln(1 + max(x, 0)), NULL-preserving."""
    return F.when(c.isNotNull(), F.log1p(F.greatest(c.cast("double"), F.lit(0.0))))


def flag(cond: Column) -> Column:
    """0/1 flag of a condition whose NULL counts as false."""
    return F.coalesce(cond, F.lit(False)).cast("bigint")
