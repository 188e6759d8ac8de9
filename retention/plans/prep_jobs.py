"""Split and model-input preparation jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.operators import prep, splits
from retention.session import job_folder
from retention.sources.tables import csv_path, feature_columns, read_table, read_trial, table_path


def temporal_split(spark: SparkSession, base: str, train_cutoff: str = "2016-06-30",
                   val_cutoff: str = "2016-12-31") -> DataFrame:
    return splits.temporal_split(read_table(spark, base, "members"), train_cutoff, val_cutoff)


def random_split(spark: SparkSession, base: str, seed: int = 1337) -> DataFrame:
    return splits.random_split(read_table(spark, base, "churn_labels"), "msno", (0.7, 0.15), seed)


def rct_stratified_folds(spark: SparkSession, base: str, n_splits: int = 5, seed: int = 1337) -> DataFrame:
    folds = splits.stratified_folds(read_trial(spark, base), "trial_id", n_splits, seed)
    return folds.select("trial_id", "cell", "fold")


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    m = read_table(spark, base, "members").select(
        "msno", F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender"))
    return prep.one_hot_labels(m, "gender").select("msno", "gender", "dummy_column")


ONE_HOT_ENCODE_SQL = """
WITH m AS (SELECT msno, coalesce(gender, 'unknown') AS gender FROM members)
SELECT msno, gender, CASE WHEN gender <> (SELECT min(gender COLLATE "C") FROM m) THEN 'gender_' || gender END AS dummy_column FROM m
"""


def drop_null_columns(spark: SparkSession, base: str) -> DataFrame:
    t = read_trial(spark, base)
    return prep.non_null_counts(t, feature_columns(t))


def low_variance_columns(spark: SparkSession, base: str, threshold: float = 1e-6) -> DataFrame:
    t = read_trial(spark, base)
    return prep.column_variances(t, feature_columns(t), threshold)


def trial_feature_prep(spark: SparkSession, base: str, threshold: float = 0.0,
                       strategy: str = "median") -> DataFrame:
    t = read_trial(spark, base)
    return prep.filled_cells(t, feature_columns(t), threshold, strategy)


def approx_feature_medians(spark: SparkSession, base: str) -> DataFrame:
    t = read_trial(spark, base)
    return prep.approx_medians(t, feature_columns(t))


def align_feature_columns(spark: SparkSession, base: str, expected: list[str] | None = None) -> DataFrame:
    expected = expected or [f"f{i}" for i in range(42)]
    return prep.align_features(read_trial(spark, base), expected)


def experiment_arm_balance(spark: SparkSession, base: str) -> DataFrame:
    t = read_trial(spark, base)
    return prep.arm_balance(t, ["outcome"] + feature_columns(t))


_COLS = ("(SELECT column_name, ordinal_position FROM information_schema.columns "
         "WHERE table_name = 'trial_customers' AND column_name LIKE 'f%')")
_LONG = ("(UNPIVOT (SELECT trial_id, COLUMNS('^f') FROM trial_customers) ON COLUMNS('^f') "
         "INTO NAME column_name VALUE value)")

DROP_NULL_COLUMNS_SQL = f"""
SELECT c.column_name, CAST(coalesce(s.n, 0) AS BIGINT) AS n_non_null, coalesce(s.n, 0) > 0 AS kept
FROM {_COLS} c LEFT JOIN (SELECT column_name, count(*) FILTER (WHERE NOT isnan(value)) AS n FROM {_LONG} GROUP BY 1) s
ON c.column_name = s.column_name
"""

LOW_VARIANCE_COLUMNS_SQL = f"""
SELECT c.column_name, CAST(coalesce(s.n, 0) AS BIGINT) AS n_non_null,
       CASE WHEN s.n >= 2 THEN s.v END AS variance, coalesce(s.n >= 2 AND s.v > 1e-6, false) AS kept
FROM {_COLS} c LEFT JOIN (SELECT column_name, count(value) AS n, var_samp(value) AS v FROM {_LONG} GROUP BY 1) s
ON c.column_name = s.column_name
"""

TRIAL_FEATURE_PREP_SQL = f"""
WITH holes AS (
  SELECT t.trial_id, c.column_name FROM trial_customers t CROSS JOIN {_COLS} c
  EXCEPT ALL SELECT trial_id, column_name FROM {_LONG}
)
SELECT h.trial_id, h.column_name, m.med AS filled_value
FROM holes h LEFT JOIN (SELECT column_name, median(value) AS med FROM {_LONG} GROUP BY 1) m
ON h.column_name = m.column_name
"""

ALIGN_FEATURE_COLUMNS_SQL = ("SELECT trial_id, [" + ", ".join([f"f{i}" for i in range(40)] + ["NULL", "NULL"])
                             + "]::DOUBLE[] AS features FROM trial_customers")

EXPERIMENT_ARM_BALANCE_SQL = """
WITH v AS (SELECT * FROM trial_customers WHERE treatment IN (0, 1) AND outcome IN (0, 1)),
long AS (UNPIVOT (SELECT treatment, CAST(outcome AS DOUBLE) AS outcome, COLUMNS('^f') FROM v)
         ON outcome, COLUMNS('^f') INTO NAME column_name VALUE value)
SELECT column_name, CAST(count(*) FILTER (WHERE treatment = 1) AS BIGINT) AS n_treated,
  CAST(count(*) FILTER (WHERE treatment = 0) AS BIGINT) AS n_control,
  avg(value) FILTER (WHERE treatment = 1) AS mean_treated, avg(value) FILTER (WHERE treatment = 0) AS mean_control,
  avg(value) FILTER (WHERE treatment = 1) - avg(value) FILTER (WHERE treatment = 0) AS diff
FROM long GROUP BY column_name
"""


def build_trial_feature_set(spark: SparkSession, base: str, threshold: float = 0.0, strategy: str = "median",
                            out_dir: str | None = None) -> DataFrame:
    """The experiment table ready for uplift training; writes it and the rows that were left out."""
    t = read_trial(spark, base)
    out = out_dir or job_folder(spark, "trial_feature_set", table_path(base, "trial_customers"), csv_path(base, "trial_customers"))
    prep.model_ready(t, feature_columns(t), threshold, strategy).write.mode("overwrite").parquet(f"{out}/features")
    t.where(~prep.valid_arm()).select("trial_id", "treatment", "outcome").write.mode("overwrite").parquet(f"{out}/left_out")
    return spark.read.parquet(f"{out}/features")


BUILD_TRIAL_FEATURE_SET_SQL = ("SELECT trial_id, " + ", ".join(
    f"coalesce(f{i}, (SELECT median(f{i}) FROM trial_customers)) AS f{i}" for i in range(40))
    + ", treatment, outcome FROM trial_customers WHERE treatment IN (0, 1) AND outcome IN (0, 1)")
