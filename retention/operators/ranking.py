"""Exact rank and running sums within groups, without putting a whole group in one task.

A ``Window.partitionBy(group).orderBy(score)`` sends every row of a group to one task; a
score table whose one run (or one tied score) holds a third of all rows would then be
ranked by a single core. Here each group is cut into contiguous *buckets* of the total
order, the bucket totals (one row per bucket) are prefix-summed by a small window, and the
window runs per (group, bucket) with those offsets added. Bucket edges come from a
hash-selected sample of the sort keys, so they are identical on every recomputation and
partitioning, and heavy ties are split too because the sort key always ends with a
unique tie-breaker.

Small groups (up to ``rows_per_bucket`` rows) take the single-window path directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention.operators.attach import attach, bounded_broadcast, null_safe_join, typed_literal

KEY = "_rank_key"
BUCKET = "_rank_bucket"


def _key(df: DataFrame, order: Sequence[tuple[str, bool]]) -> Column:
    """A struct whose ascending order is the requested order; NULLs always last."""
    fields = []
    types = dict(df.dtypes)
    for i, (name, descending) in enumerate(order):
        c = F.col(name)
        typ = types[name]
        numeric = typ in ("double", "float") or typ in ("bigint", "int", "smallint", "tinyint") \
            or typ.startswith("decimal")
        if typ in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        if descending:
            if not numeric:
                raise ValueError(f"descending order needs a numeric column, got {name}: {typ}")
            c = -c
        zero = F.lit(0).cast(typ) if numeric else F.lit("")
        fields.append(F.when(c.isNull(), 1).otherwise(0).alias(f"n{i}"))
        fields.append(F.coalesce(c, zero).alias(f"v{i}"))
    return F.struct(*fields)


def rank_rows(df: DataFrame, partition_by: Sequence[str], order: Sequence[tuple[str, bool]],
              sums: Sequence[str] = (), rank_col: str = "rank",
              rows_per_bucket: int = 2_000_000, oversample: int = 24) -> DataFrame:
    """Add ``rank_col`` (1..n within each group) and inclusive running sums ``cum_<c>``.

    ``order`` is a list of (column, descending); its last column must make the order total
    within a group (a unique id), so the rank is fully determined. NULLs sort last.
    """
    part = list(partition_by)
    keyed = df.withColumn(KEY, _key(df, order))
    sums = list(sums)

    counts = keyed.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    biggest = counts.agg(F.max("_n")).first()[0] or 0

    if biggest <= rows_per_bucket:
        w = Window.partitionBy(*part).orderBy(KEY) if part else Window.orderBy(KEY)
        wr = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = keyed.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
        for s in sums:
            out = out.withColumn(f"cum_{s}", F.sum(F.col(s)).over(wr))
        return out.drop(KEY)

    # Bucket edges per group from a deterministic sample of sort keys.
    key_type = keyed.schema[KEY].dataType
    buckets = F.ceil(F.col("_n") / F.lit(rows_per_bucket)).cast("int")
    plan = counts.select(*part, buckets.alias("_nb"), F.least(F.lit(1.0), buckets * oversample / F.col("_n")).alias("_rate"))
    u = (F.pmod(F.xxhash64(*[F.col(c) for c, _ in order], F.lit(7919)), F.lit(1 << 30))
         .cast("double") / F.lit(float(1 << 30)))
    sampled = attach(keyed, plan, part) \
        .where(u < F.col("_rate"))
    edge_df = (sampled.groupBy(*part, "_nb")
               .agg(F.array_sort(F.collect_list(KEY)).alias("_s"))
               .select(*part, F.when(F.col("_nb") > 1, F.expr(
                   "transform(sequence(1, _nb - 1), i -> _s[cast(floor(i * size(_s) / _nb) as int)])"))
                   .otherwise(F.array().cast(T.ArrayType(key_type))).alias("_edges")))
    if part:
        with_edges = null_safe_join(keyed, bounded_broadcast(edge_df), part, "left")
    else:
        edge_row = edge_df.first()
        with_edges = keyed.withColumn("_edges", typed_literal(edge_row["_edges"] if edge_row else [], T.ArrayType(key_type)))
    bucketed = with_edges \
        .withColumn(BUCKET, F.size(F.filter(F.coalesce(F.col("_edges"), F.array().cast(
            T.ArrayType(key_type))), lambda e: e <= F.col(KEY)))).drop("_edges")

    # Bucket totals -> exclusive offsets: a running sum over the buckets of each group, computed by Spark rather than on the driver.
    tot = (bucketed.groupBy(*part, BUCKET)
           .agg(F.count(F.lit(1)).alias("_rank_cnt"), *[F.sum(s).alias(f"_t_{s}") for s in sums]))
    before = (Window.partitionBy(*part) if part else Window.partitionBy()).orderBy(BUCKET) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_rank_cnt").over(before), F.lit(0)).cast("bigint").alias("_off_c")]
    for s in sums:
        dtype = bucketed.schema[s].dataType
        typ = "double" if isinstance(dtype, (T.DoubleType, T.FloatType)) else "bigint"
        offset_cols.append(F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).cast(typ).alias(f"_off_{s}"))
    offsets = bounded_broadcast(tot.select(*part, BUCKET, *offset_cols))
    joined = null_safe_join(bucketed, offsets, part + [BUCKET], "left")
    w = Window.partitionBy(*part, BUCKET).orderBy(KEY)
    wr = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn(rank_col, (F.col("_off_c") + F.row_number().over(w)).cast("bigint"))
    for s in sums:
        out = out.withColumn(f"cum_{s}", F.col(f"_off_{s}") + F.sum(F.col(s)).over(wr))
    return out.drop(KEY, BUCKET, "_off_c", *[f"_off_{s}" for s in sums])
