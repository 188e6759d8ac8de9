"""How far feature distributions and streamed scores move over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.operators.features import WINDOWS, listening_features, transaction_features
from retention.operators.prep import stack_columns
from retention.operators.ranking import rank_rows
from retention.session import cut_lineage

#: Stretches of the number line for every doubling of a value.
STRETCHES = 512


def feature_values(transactions: DataFrame, user_logs: DataFrame, cutoff: str) -> DataFrame:
    """(column_name, value) of every member's payment and listening features at the cutoff."""
    paid = cut_lineage(transaction_features(transactions, cutoff))
    heard = cut_lineage(listening_features(user_logs, cutoff))
    values = [c for c in heard.columns if c not in ("msno", "window_days")]
    cells = F.array(*[F.struct(F.concat_ws("_", F.lit(c), F.concat("window_days", F.lit("d"))).alias("column_name"),
                               F.col(c).cast("double").alias("value")) for c in values])
    names = [c for c in paid.columns if c != "msno"] + [f"{c}_{w}d" for c in values for w in WINDOWS]
    # One empty cell per feature keeps features without any member in the result.
    every = paid.sparkSession.createDataFrame([(n, None) for n in names], "column_name string, value double")
    return stack_columns(paid, [c for c in paid.columns if c != "msno"]).unionByName(heard.select(F.inline(cells))).unionByName(every)


def _stretch(value: Column) -> Column:
    """Number of the stretch of the number line that holds the value: rising with it, and narrower near zero."""
    return F.floor(F.signum(value) * F.log2(1 + F.abs(value)) * STRETCHES)


def distribution_shift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Per feature: value counts of both sides and the Kolmogorov-Smirnov distance between them.

    Counts by stretch of the number line give the exact distance at the end of every stretch, and the most that it
    can reach within one. Only stretches that could hold a larger distance are looked at value by value.
    """
    number = F.when(~F.isnan("value"), F.col("value"))
    sides = baseline.withColumn("_new", F.lit(0)).unionByName(current.withColumn("_new", F.lit(1))) \
        .select(F.col("column_name").alias("feature"), number.alias("value"), _stretch(number).alias("_stretch"), "_new")
    known = F.col("value").isNotNull()
    counts = [F.count_if(known & (F.col("_new") == side)).alias(c) for side, c in enumerate(("_b", "_c"))]
    all_of = Window.partitionBy("feature")
    so_far = all_of.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    share = lambda b, c: (F.try_divide(b, "n_baseline"), F.try_divide(c, "n_current"))
    gap = lambda b, c: F.abs(share(b, c)[0] - share(b, c)[1])
    coarse = cut_lineage(sides.groupBy("feature", "_stretch").agg(*counts)).select(
        "*", before("_b").alias("_b0"), before("_c").alias("_c0"), F.sum("_b").over(all_of).alias("n_baseline"), F.sum("_c").over(all_of).alias("n_current"))
    (b0, c0), (b1, c1) = share(F.col("_b0"), F.col("_c0")), share(F.col("_b0") + F.col("_b"), F.col("_c0") + F.col("_c"))
    ends = coarse.withColumn("_gap", F.abs(b1 - c1)).withColumn("_most", F.greatest(b1 - c0, c1 - b0))
    doubtful = ends.withColumn("_best", F.max("_gap").over(all_of)).where(F.col("_most") > F.col("_best")) \
        .select("feature", "_stretch", "_b0", "_c0", "n_baseline", "n_current")
    values = cut_lineage(sides.join(F.broadcast(doubtful.select("feature", "_stretch")), ["feature", "_stretch"])
                         .groupBy("feature", "_stretch", "value").agg(*counts))
    running = rank_rows(values, ["feature", "_stretch"], [("value", False)], sums=["_b", "_c"]).join(F.broadcast(doubtful), ["feature", "_stretch"])
    within = running.select("feature", "n_baseline", "n_current", gap(F.col("_b0") + F.col("cum__b"), F.col("_c0") + F.col("cum__c")).alias("_gap"))
    return ends.select(within.columns).unionByName(within).groupBy("feature", "n_baseline", "n_current").agg(F.max("_gap").alias("ks"))


def score_moves(scores: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Per run and day: members compared with their previous score, and those that moved beyond the threshold.

    ``scores`` holds (run_id, msno, batch_at, p_churn); repeated rows count once. A member's rows number
    at most the scoring batches, so one window per member stays small.
    """
    once = scores.dropDuplicates(["run_id", "msno", "batch_at"])
    before = F.lag("p_churn").over(Window.partitionBy("run_id", "msno").orderBy("batch_at"))
    compared = once.withColumn("_before", before).where(F.col("_before").isNotNull())
    moved = F.round(F.abs(F.col("p_churn") - F.col("_before")), 6) > threshold
    members = compared.groupBy("run_id", F.to_date("batch_at").alias("day"), "msno").agg(F.max(moved).alias("_moved"))
    return members.groupBy("run_id", "day").agg(F.count(F.lit(1)).alias("n_members"), F.count_if("_moved").alias("n_moved")) \
        .withColumn("share_moved", F.col("n_moved") / F.col("n_members"))


MEMBER_CHURN_SCORE_DRIFT_SQL = """
WITH s AS (SELECT *, lag(p_churn) OVER (PARTITION BY run_id, msno ORDER BY batch_at) AS before FROM (SELECT DISTINCT * FROM score_updates)),
m AS (SELECT run_id, CAST(batch_at AS DATE) AS day, msno, max(round(abs(p_churn - before), 6) > 0.1) AS moved
      FROM s WHERE before IS NOT NULL GROUP BY ALL)
SELECT run_id, day, count(*) AS n_members, count(*) FILTER (WHERE moved) AS n_moved, count(*) FILTER (WHERE moved) / count(*) AS share_moved
FROM m GROUP BY ALL
"""
