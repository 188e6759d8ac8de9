"""Attach per-group totals to rows without pairing every row with every total row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side (in rows) that is shipped whole to every task instead of shuffled.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` hinted for a broadcast join only when it holds at most ``max_rows`` rows.

    The side -- an aggregate the plan computes anyway -- is persisted and counted once, so
    the check adds no second pass over the input. A larger side is returned without the
    hint and the join shuffles both inputs on its keys instead.
    """
    side = side.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(side) if side.count() <= max_rows else side


def typed_literal(value, dtype: T.DataType) -> Column:
    """A literal column of ``dtype`` holding a collected value (structs and arrays included)."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.StructType):
        return F.struct(*[typed_literal(value[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        if not value:
            return F.array().cast(dtype)
        return F.array(*[typed_literal(v, dtype.elementType) for v in value])
    return F.lit(value).cast(dtype)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the result keeps the left side's key columns."""
    own = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(own, same, how).drop(*[f"_right_{k}" for k in keys])


def attach(df: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the columns of ``totals`` added.

    With group keys, ``totals`` holds one row per group and is broadcast-joined on them when
    its row count is within the broadcast bound (shuffle-joined otherwise). Without keys it is a global aggregate -- exactly one row --
    whose values are fetched once and added as literals, so the plan gets no join at all.
    """
    keys = list(keys)
    if keys:
        return null_safe_join(df, bounded_broadcast(totals), keys)
    rows = totals.collect()
    if len(rows) != 1:
        raise ValueError(f"a global total has one row, got {len(rows)}")
    row = rows[0]
    return df.select("*", *[typed_literal(row[c], totals.schema[c].dataType).alias(c) for c in totals.columns])
