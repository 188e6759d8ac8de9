"""Metric jobs over exported score tables (risk, uplift and survival runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.operators import live_scores
from retention.operators import risk_metrics as rm
from retention.operators import survival_metrics as sm
from retention.operators import uplift_metrics as um
from retention.sources.tables import read_table, read_trial

RUN_SPLIT = ["run_id", "split"]


def _risk(spark, base):
    return read_table(spark, base, "risk_scores")


def calibration_table(spark: SparkSession, base: str, n_bins: int = 20) -> DataFrame:
    return rm.calibration_table(_risk(spark, base), RUN_SPLIT, n_bins=n_bins)


def expected_calibration_error(spark: SparkSession, base: str, n_bins: int = 20) -> DataFrame:
    return rm.expected_calibration_error(_risk(spark, base), RUN_SPLIT, n_bins=n_bins)


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return rm.auc_and_ap(_risk(spark, base), RUN_SPLIT).select(*RUN_SPLIT, "auc")


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    return rm.auc_and_ap(_risk(spark, base), RUN_SPLIT).select(*RUN_SPLIT, "average_precision")


def lift_by_decile(spark: SparkSession, base: str) -> DataFrame:
    return rm.lift_by_decile(_risk(spark, base), RUN_SPLIT)


def risk_metrics(spark: SparkSession, base: str) -> DataFrame:
    return rm.risk_metric_bundle(_risk(spark, base), RUN_SPLIT)


def calibration_kpis(spark: SparkSession, base: str) -> DataFrame:
    return rm.calibration_kpis(_risk(spark, base).where(F.col("split") == "test"), ["run_id"])


def risk_run_comparison(spark: SparkSession, base: str) -> DataFrame:
    return rm.run_comparison(_risk(spark, base).where(F.col("split") == "test"))


def live_score_quality(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """How well the churn scores in force on each day foretold who cancelled in the following days."""
    return live_scores.live_score_quality(read_table(spark, base, "score_updates"), read_table(spark, base, "transactions"), days)


def split_rates(spark: SparkSession, base: str) -> DataFrame:
    r = _risk(spark, base).groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("is_churn").cast("double")).alias("rate")) \
        .select(F.lit("risk").alias("source"), "run_id", "split", "n_rows", "rate",
                F.lit(None).cast("double").alias("treated_share"))
    s = read_table(spark, base, "survival_scores").groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("event").cast("double")).alias("rate")) \
        .select(F.lit("survival").alias("source"), "run_id", "split", "n_rows", "rate",
                F.lit(None).cast("double").alias("treated_share"))
    u = read_table(spark, base, "uplift_scores").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("outcome").cast("double")).alias("rate"),
        F.avg((F.col("treatment") == 1).cast("double")).alias("treated_share")) \
        .select(F.lit("uplift").alias("source"), "run_id", F.lit("all").alias("split"), "n_rows", "rate",
                "treated_share")
    return r.unionByName(s).unionByName(u)


SPLIT_RATES_SQL = """
SELECT 'risk' AS source, run_id, split, CAST(count(*) AS BIGINT) AS n_rows, avg(is_churn::DOUBLE) AS rate,
       CAST(NULL AS DOUBLE) AS treated_share FROM risk_scores GROUP BY run_id, split
UNION ALL SELECT 'survival', run_id, split, count(*), avg(event::DOUBLE), NULL FROM survival_scores GROUP BY run_id, split
UNION ALL SELECT 'uplift', run_id, 'all', count(*), avg(outcome::DOUBLE), avg(CASE WHEN treatment = 1 THEN 1.0 ELSE 0.0 END)
FROM uplift_scores GROUP BY run_id
"""

RISK_RUN_COMPARISON_SQL = """
WITH t AS (SELECT * FROM risk_scores WHERE split = 'test'),
pairs AS (SELECT a.run_id AS run_a, b.run_id AS run_b, a.msno, a.p_churn AS pa, a.is_churn AS ya, b.p_churn AS pb, b.is_churn AS yb
          FROM t a JOIN t b ON a.msno = b.msno AND a.run_id < b.run_id),
long AS (SELECT run_a, run_b, 'a' AS side, pa AS p, ya AS y FROM pairs UNION ALL SELECT run_a, run_b, 'b', pb, yb FROM pairs),
h AS (SELECT run_a, run_b, side, p, sum(y)::DOUBLE AS pos, sum(1 - y)::DOUBLE AS neg FROM long GROUP BY ALL),
c AS (SELECT *, sum(neg) OVER (PARTITION BY run_a, run_b, side ORDER BY p) - neg AS below,
        sum(pos) OVER (PARTITION BY run_a, run_b, side) AS tp, sum(neg) OVER (PARTITION BY run_a, run_b, side) AS tn FROM h),
auc AS (SELECT run_a, run_b, side, CASE WHEN max(tp) > 0 AND max(tn) > 0 THEN sum(pos * (below + 0.5 * neg)) / (max(tp) * max(tn)) END AS auc
        FROM c GROUP BY ALL),
br AS (SELECT run_a, run_b, count(*) AS n, avg(power(pa - ya, 2)) AS ba, avg(power(pb - yb, 2)) AS bb FROM pairs GROUP BY ALL)
SELECT br.run_a, br.run_b, CAST(br.n AS BIGINT) AS n_common, a.auc AS auc_a, b.auc AS auc_b, b.auc - a.auc AS auc_diff, bb - ba AS brier_diff
FROM br JOIN auc a ON a.run_a = br.run_a AND a.run_b = br.run_b AND a.side = 'a'
JOIN auc b ON b.run_a = br.run_a AND b.run_b = br.run_b AND b.side = 'b'
"""


def _uplift(spark, base):
    return read_table(spark, base, "uplift_scores")


def qini_curve(spark: SparkSession, base: str) -> DataFrame:
    return um.qini_curve(_uplift(spark, base))


def qini_coefficient(spark: SparkSession, base: str) -> DataFrame:
    return um.qini_coefficient(_uplift(spark, base))


def auuc(spark: SparkSession, base: str) -> DataFrame:
    return um.auuc(_uplift(spark, base))


def uplift_at_k(spark: SparkSession, base: str, k_percents=(10, 20, 30)) -> DataFrame:
    return um.uplift_at_k(_uplift(spark, base), k_percents)


def uplift_by_decile(spark: SparkSession, base: str) -> DataFrame:
    return um.uplift_by_decile(_uplift(spark, base))


def uplift_metrics(spark: SparkSession, base: str) -> DataFrame:
    return um.uplift_metric_bundle(_uplift(spark, base))


def scored_policy_evaluation(spark: SparkSession, base: str, fractions=(0.1, 0.2, 0.3)) -> DataFrame:
    """Targeting evaluated on the experiment: arms and outcomes come from the trial table."""
    scores = _uplift(spark, base).select("run_id", "trial_id", "uplift")
    trial = read_trial(spark, base).select("trial_id", "treatment", "outcome")
    return um.targeted_gain(scores.join(trial, "trial_id"), fractions)


SCORED_POLICY_EVALUATION_SQL = """
WITH v AS (SELECT s.run_id, s.trial_id, s.uplift, t.treatment, t.outcome FROM uplift_scores s
           JOIN trial_customers t ON s.trial_id = t.trial_id WHERE t.treatment IN (0, 1) AND t.outcome IN (0, 1)),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY uplift DESC NULLS LAST, trial_id) AS rk,
        count(*) OVER (PARTITION BY run_id) AS n FROM v),
f AS (SELECT DISTINCT run_id, n, fr, CAST(greatest(ceil(n * fr), 1) AS BIGINT) AS m FROM r, (VALUES (0.1), (0.2), (0.3)) x(fr))
SELECT f.run_id, CAST(f.fr AS DOUBLE) AS fraction, f.m AS n_targeted,
  (avg(r.outcome::DOUBLE) FILTER (WHERE r.treatment = 1) - avg(r.outcome::DOUBLE) FILTER (WHERE r.treatment = 0)) * f.m AS observed_gain
FROM f JOIN r ON r.run_id = f.run_id AND r.rk <= f.m GROUP BY f.run_id, f.fr, f.m
"""


def _surv(spark, base):
    s = read_table(spark, base, "survival_scores")
    return s.where(F.col("split") == "train"), s.where(F.col("split") == "test")


def concordance_index(spark: SparkSession, base: str) -> DataFrame:
    return sm.concordance(_surv(spark, base)[1], ["run_id"])


def binned_concordance_index(spark: SparkSession, base: str, n_bins: int = 1000) -> DataFrame:
    return sm.binned_concordance(_surv(spark, base)[1], ["run_id"], n_bins)


def kaplan_meier(spark: SparkSession, base: str) -> DataFrame:
    return sm.kaplan_meier(read_table(spark, base, "survival_scores"), RUN_SPLIT)


def time_dependent_auc(spark: SparkSession, base: str) -> DataFrame:
    train, test = _surv(spark, base)
    return sm.time_dependent_auc(train, test)


def integrated_brier_score(spark: SparkSession, base: str) -> DataFrame:
    train, test = _surv(spark, base)
    return sm.brier_scores(train, test)


def survival_metrics(spark: SparkSession, base: str) -> DataFrame:
    train, test = _surv(spark, base)
    return sm.survival_metric_bundle(train, test)


def cohort_median_survival(spark: SparkSession, base: str) -> DataFrame:
    return sm.cohort_medians(_surv(spark, base)[1])


def survival_kpis(spark: SparkSession, base: str) -> DataFrame:
    return sm.survival_kpis(_surv(spark, base)[1])


def isotonic_calibration(spark: SparkSession, base: str) -> DataFrame:
    from retention.models.calibration import isotonic_by_run
    return isotonic_by_run(_risk(spark, base))


def platt_calibration(spark: SparkSession, base: str) -> DataFrame:
    from retention.models.calibration import platt_by_run
    return platt_by_run(_risk(spark, base))
