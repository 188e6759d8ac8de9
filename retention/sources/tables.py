"""Declared schemas of the subscription, experiment and score tables, and their readers.

Every reader selects only the declared columns (so Parquet column pruning reaches the
scan) and casts each one with ``try_cast``, so a value of the wrong type becomes NULL
and is counted by validation instead of failing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retention.session import path_exists

# Declared columns and Spark types of each raw table, in table order.
MEMBERS = [("msno", "string"), ("city", "bigint"), ("bd", "bigint"), ("gender", "string"),
           ("registered_via", "bigint"), ("registration_init_time", "bigint")]
TRANSACTIONS = [("msno", "string"), ("payment_method_id", "bigint"), ("payment_plan_days", "bigint"),
                ("plan_list_price", "bigint"), ("actual_amount_paid", "bigint"),
                ("is_auto_renew", "bigint"), ("transaction_date", "bigint"),
                ("membership_expire_date", "bigint"), ("is_cancel", "bigint")]
USER_LOGS = [("msno", "string"), ("date", "bigint"), ("num_25", "bigint"), ("num_50", "bigint"),
             ("num_75", "bigint"), ("num_985", "bigint"), ("num_100", "bigint"),
             ("num_unq", "bigint"), ("total_secs", "double")]
CHURN_LABELS = [("msno", "string"), ("is_churn", "bigint")]
PLAY_EVENTS = [("event_id", "bigint"), ("msno", "string"), ("song_id", "bigint"),
               ("played_at", "timestamp"), ("received_at", "timestamp"), ("pct_bucket", "bigint"),
               ("secs_played", "double"), ("device", "string")]
RISK_SCORES = [("run_id", "string"), ("msno", "string"), ("split", "string"),
               ("p_churn", "double"), ("is_churn", "bigint")]
UPLIFT_SCORES = [("run_id", "string"), ("trial_id", "bigint"), ("uplift", "double"),
                 ("treatment", "bigint"), ("outcome", "bigint")]
SURVIVAL_SCORES = [("run_id", "string"), ("msno", "string"), ("split", "string"),
                   ("duration_days", "double"), ("event", "bigint"), ("risk_score", "double"),
                   ("s_22d", "double"), ("s_45d", "double"), ("s_67d", "double")]
CAMPAIGN_POPULATION = [("customer_id", "bigint"), ("segment", "string"), ("risk_score", "double"),
                       ("uplift_score", "double"), ("base_outcome", "double"),
                       ("treatment_lift", "double")]
SCORE_UPDATES = [("run_id", "string"), ("msno", "string"), ("batch_at", "timestamp_ntz"), ("p_churn", "double")]

DECLARED = {
    "members": MEMBERS,
    "transactions": TRANSACTIONS,
    "user_logs": USER_LOGS,
    "churn_labels": CHURN_LABELS,
    "play_events": PLAY_EVENTS,
    "risk_scores": RISK_SCORES,
    "uplift_scores": UPLIFT_SCORES,
    "survival_scores": SURVIVAL_SCORES,
    "campaign_population": CAMPAIGN_POPULATION,
    "score_updates": SCORE_UPDATES,
}

SUBSCRIPTION_TABLES = ("members", "transactions", "user_logs", "churn_labels")


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string for ``spark.read.schema`` / ``readStream.schema``."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def csv_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.csv")


def _cast(name: str, typ: str, stored: dict[str, str]) -> Column:
    if name not in stored:
        return F.lit(None).cast(typ).alias(name)
    c = F.col(f"`{name}`")
    if stored[name] == typ and typ != "double":
        return c        # a plain column, so filters on it reach the Parquet scan
    if typ == "double":
        # NaN is treated as a missing value everywhere (pandas semantics).
        c = c.try_cast("double")
        return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c).alias(name)
    if typ == "bigint":
        # '12.0' style text must still cast; going through double keeps it exact for ints.
        return F.coalesce(c.try_cast("bigint"),
                          F.when(c.try_cast("double") == F.floor(c.try_cast("double")),
                                 c.try_cast("double").try_cast("bigint"))).alias(name)
    return c.try_cast(typ).alias(name)


def conform(df: DataFrame, columns: list[tuple[str, str]], unreadable: dict[str, int] | None = None) -> DataFrame:
    """Select the declared columns in declared order, try-casting each (undeclared dropped).

    ``unreadable`` names columns in which text that is no number becomes the given value instead of NULL.
    """
    stored, wrong = dict(df.dtypes), unreadable or {}

    def typed(name: str, typ: str) -> Column:
        value = _cast(name, typ, stored)
        if name not in wrong or stored.get(name) != "string":
            return value
        return F.when(F.col(f"`{name}`").isNotNull() & value.isNull(), F.lit(wrong[name]).cast(typ)).otherwise(value).alias(name)

    return df.select([typed(n, t) for n, t in columns])


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table as stored: Parquet, else CSV with a header (all text)."""
    pq, csv = table_path(base, name), csv_path(base, name)
    if path_exists(spark, pq) or not path_exists(spark, csv):
        # A missing Parquet path raises PATH_NOT_FOUND from Spark itself.
        return spark.read.parquet(pq)
    return spark.read.option("header", True).csv(csv)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one declared table with its declared schema."""
    df = read_raw(spark, base, name)
    if name in DECLARED:
        return conform(df, DECLARED[name])
    return df


def read_trial(spark: SparkSession, base: str, name: str = "trial_customers") -> DataFrame:
    """Read the experiment table: open schema of ``f*`` doubles plus treatment and outcome.

    The stable row id is ``trial_id`` when present. Otherwise it is a hash of the row's values and,
    for repeated rows, of their number among equal rows, so it depends on neither file names nor order.
    """
    df = read_raw(spark, base, name)
    feats = feature_columns(df)
    cols = []
    if "trial_id" in df.columns:
        cols.append(_cast("trial_id", "bigint", dict(df.dtypes)))
    else:
        values = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
        df = df.withColumn("_row", F.sha2(values, 256))
        copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
        df = df.withColumn("_copy", copy)
        cols.append(F.xxhash64("_row", "_copy").alias("trial_id"))
    present = dict(df.dtypes)
    cols += [_cast(f, "double", present) for f in feats]
    cols += [_cast("treatment", "bigint", present), _cast("outcome", "bigint", present)]
    return df.select(cols)


def feature_columns(df: DataFrame) -> list[str]:
    """Experiment feature columns: every column whose name starts with ``f``, table order."""
    return [c for c in df.columns if c.startswith("f")]


def load_subscription(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The four subscription tables as lazy DataFrames."""
    return {n: read_table(spark, base, n) for n in SUBSCRIPTION_TABLES}
