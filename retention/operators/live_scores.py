"""Churn scores in use: alerts when a member's score gets high, and how well scores foretell cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.functions.dates import yyyymmdd_to_date
from retention.operators.attach import attach
from retention.operators.risk_metrics import auc_and_ap

MEMBER = ["run_id", "msno"]


def _scores(scores: DataFrame) -> DataFrame:
    """Every score once; null and NaN are no scores."""
    return scores.where(F.col("p_churn").isNotNull() & ~F.isnan("p_churn")).dropDuplicates([*MEMBER, "batch_at"])


def churn_alerts(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per stretch of scores at or above the threshold, with the score below it that ended the stretch.

    ``scores`` holds (run_id, msno, batch_at, p_churn) in any order. A member has at most one score per
    batch, so one window per member stays small.
    """
    in_time = Window.partitionBy(*MEMBER).orderBy("batch_at")
    high = F.col("p_churn") >= threshold
    rows = _scores(scores).select("*", high.alias("high"), F.coalesce(F.lag(high).over(in_time), F.lit(False)).alias("was_high"))
    numbered = rows.withColumn("alert", F.sum((F.col("high") & ~F.col("was_high")).cast("int")).over(in_time)).where(F.col("alert") > 0)
    return numbered.groupBy(*MEMBER, "alert").agg(
        F.min("batch_at").alias("opened_at"), F.min(F.when(~F.col("high"), F.col("batch_at"))).alias("closed_at"),
        F.count_if("high").alias("n_scores"), F.max(F.when(F.col("high"), F.col("p_churn"))).alias("peak")).drop("alert")


def _pieces(in_force: DataFrame, days: int) -> DataFrame:
    """Stretches of days on which a member's score and its outcome stay the same: run_id, score, cancelled, start, end (exclusive)."""
    # A cancellation on day c is foretold from c - days to c - 1, so the outcome changes on c - days and on c.
    changes = F.flatten(F.transform("cancels", lambda c: F.array(c - days, c)))
    within = F.filter(changes, lambda p: (p > F.col("start")) & (p < F.col("end")))
    cut = in_force.withColumn("cuts", F.array_sort(F.array_distinct(F.concat(F.array("start", "end"), within))))
    pieces = F.transform(F.slice("cuts", 1, F.size("cuts") - 1), lambda p, i: F.struct(
        p.alias("start"), F.get("cuts", i + 1).alias("end"), F.exists("cancels", lambda c: (c - days <= p) & (p < c)).cast("int").alias("cancelled")))
    return cut.select("run_id", "score", F.inline(pieces))


def live_score_quality(scores: DataFrame, transactions: DataFrame, days: int = 30) -> DataFrame:
    """Per run and calendar day: how the scores then in force compare with who cancelled in the ``days`` after it.

    A score holds until the member's next one. Members are not repeated per day: each stretch of days with
    one score and one outcome adds to a count per distinct score where it begins, and leaves it where it ends.
    Days whose outcome is not yet known are absent, as are members without a transaction.
    """
    number = F.unix_date
    paid = yyyymmdd_to_date("transaction_date")
    outcomes = transactions.groupBy("msno").agg(F.collect_set(F.when(F.col("is_cancel") == 1, number(paid))).alias("cancels"))
    known = transactions.agg((number(F.max(paid)) - days).alias("known"))
    day = number(F.to_date("batch_at"))
    runs = attach(scores.groupBy("run_id").agg(F.max(day).alias("last")), known, []) \
        .select("run_id", (F.least("last", "known") + 1).alias("stop"))
    latest = _scores(scores).groupBy(*MEMBER, day.alias("start")).agg(F.max_by("p_churn", "batch_at").alias("score"))
    following = F.lead("start").over(Window.partitionBy(*MEMBER).orderBy("start"))
    in_force = (attach(latest.withColumn("next", following), runs, ["run_id"]).withColumn("end", F.least("next", "stop"))
                .where((F.col("start") < F.col("end")) & F.col("stop").isNotNull()).join(outcomes, "msno"))

    one = ["run_id", "score", "cancelled"]
    steps = _pieces(in_force, days).select(*one, F.inline(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("step")),
                                                                  F.struct(F.col("end").alias("day"), F.lit(-1).alias("step")))))
    by_day = Window.partitionBy(*one).orderBy("day")
    counts = steps.groupBy(*one, "day").agg(F.sum("step").alias("step")).select(
        *one, "day", F.sum("step").over(by_day).alias("n"), F.lead("day").over(by_day).alias("next")).where(F.col("n") > 0)
    daily = counts.select(*one, "n", F.explode(F.sequence(F.col("day"), F.col("next") - 1)).alias("day"))
    keys = ["run_id", "day"]
    n, gap = F.col("n"), F.col("score") - F.col("cancelled")
    totals = daily.groupBy(*keys).agg(
        F.sum("n").alias("n_members"), F.sum(n * F.col("cancelled")).alias("n_cancelled"),
        (F.sum(n * F.col("score")) / F.sum("n")).alias("mean_score"), (F.sum(n * gap * gap) / F.sum("n")).alias("brier"))
    auc = auc_and_ap(daily, keys, "score", "cancelled", "n").select(*keys, "auc")
    return totals.join(auc, keys).withColumn("day", F.date_from_unix_date("day"))


CHURN_ALERTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM score_updates WHERE NOT isnan(p_churn)),
h AS (SELECT *, p_churn >= 0.5 AND NOT coalesce(lag(p_churn) OVER w >= 0.5, false) AS opens FROM s
      WINDOW w AS (PARTITION BY run_id, msno ORDER BY batch_at)),
o AS (SELECT run_id, msno, batch_at AS opened_at FROM h WHERE opens),
c AS (SELECT o.*, (SELECT min(s.batch_at) FROM s WHERE s.run_id = o.run_id AND s.msno = o.msno AND s.batch_at > o.opened_at AND s.p_churn < 0.5) AS closed_at FROM o)
SELECT c.run_id, c.msno, c.opened_at, c.closed_at, count(*) AS n_scores, max(s.p_churn) AS peak
FROM c JOIN s ON s.run_id = c.run_id AND s.msno = c.msno AND s.batch_at >= c.opened_at AND (c.closed_at IS NULL OR s.batch_at < c.closed_at)
GROUP BY ALL
"""

LIVE_SCORE_QUALITY_SQL = """
WITH t AS (SELECT msno, is_cancel, CASE WHEN length(CAST(transaction_date AS VARCHAR)) = 8
             THEN CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) END AS paid FROM transactions),
d AS (SELECT run_id, CAST(unnest(generate_series(CAST(min(batch_at) AS DATE), CAST(max(batch_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
      FROM score_updates GROUP BY run_id),
f AS (SELECT d.run_id, d.day, s.msno, arg_max(s.p_churn, s.batch_at) AS score FROM d JOIN score_updates s
      ON s.run_id = d.run_id AND CAST(s.batch_at AS DATE) <= d.day AND NOT isnan(s.p_churn)
      WHERE d.day + 30 <= (SELECT max(paid) FROM t) GROUP BY ALL),
x AS (SELECT DISTINCT d.day, t.msno FROM (SELECT DISTINCT day FROM d) d JOIN t ON t.is_cancel = 1 AND t.paid > d.day AND t.paid <= d.day + 30),
y AS (SELECT f.*, CASE WHEN x.msno IS NULL THEN 0 ELSE 1 END AS cancelled FROM f LEFT JOIN x ON x.msno = f.msno AND x.day = f.day
      WHERE f.msno IN (SELECT msno FROM t)),
r AS (SELECT *, rank() OVER (PARTITION BY run_id, day ORDER BY score) + (count(*) OVER (PARTITION BY run_id, day, score) - 1) / 2 AS place FROM y)
SELECT run_id, day, count(*) AS n_members, CAST(sum(cancelled) AS BIGINT) AS n_cancelled, avg(score) AS mean_score, avg((score - cancelled) ** 2) AS brier,
  CASE WHEN sum(cancelled) BETWEEN 1 AND count(*) - 1 THEN (sum(place) FILTER (WHERE cancelled = 1) - sum(cancelled) * (sum(cancelled) + 1) / 2)
    / (sum(cancelled) * (count(*) - sum(cancelled))) END AS auc
FROM r GROUP BY run_id, day
"""
