"""Validation, profiling and sampling jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.functions.dates import DEFAULT_CUTOFF, as_date, yyyymmdd_to_date
from retention.operators import quality as q
from retention.sources.tables import DECLARED, SUBSCRIPTION_TABLES, conform, load_subscription, read_raw, read_table
from retention.session import job_folder


def validate_subscription_tables(spark: SparkSession, base: str, mode: str = "report") -> DataFrame:
    """Every declared check of the four subscription tables, failures counted in one pass each."""
    tables = {t: conform(read_raw(spark, base, t), DECLARED[t], q.UNREADABLE.get(t)) for t in SUBSCRIPTION_TABLES}
    return q.validate_subscription(tables, mode)


def validate_trial_table(spark: SparkSession, base: str, mode: str = "report") -> DataFrame:
    return q.validate_trial(read_raw(spark, base, "trial_customers"), mode)


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    raw = {t: read_raw(spark, base, t) for t in SUBSCRIPTION_TABLES}
    trial = read_raw(spark, base, "trial_customers")
    return q.dataset_summary(raw, trial.select("treatment", *[c for c in trial.columns if c.startswith("f")]))


def entity_consistent_sample(spark: SparkSession, base: str, frac: float = 0.3, seed: int = 1337,
                             out_dir: str | None = None) -> DataFrame:
    """Sample members by id, keep all their child rows and write the four tables below ``out_dir``.

    The folder defaults to one in the shared checkpoint folder.
    """
    sampled = q.sample_members(load_subscription(spark, base), frac, seed)
    q.write_sample(sampled, out_dir or job_folder(spark, "member-sample", base))
    return q.sample_counts(sampled)


def table_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    from functools import reduce
    parts = [q.table_fingerprint(read_raw(spark, base, t), t)
             for t in (*SUBSCRIPTION_TABLES, "trial_customers")]
    return reduce(DataFrame.unionByName, parts)


def transaction_quarantine(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write valid transactions and failing ones to separate tables; return the failing ones.

    The tables ``clean`` and ``quarantine`` go below ``out_dir``, or else into the shared checkpoint folder.
    """
    transactions = read_table(spark, base, "transactions")
    folder = out_dir or job_folder(spark, "transaction-quarantine", base)
    q.write_quarantine(transactions, f"{folder}/clean", f"{folder}/quarantine")
    return q.quarantined_rows(transactions)


def member_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    return q.member_duplicates(read_table(spark, base, "members"))


def orphan_member_references(spark: SparkSession, base: str) -> DataFrame:
    t = load_subscription(spark, base)
    return q.orphan_references(t["members"], {k: t[k] for k in ("transactions", "user_logs", "churn_labels")})


def label_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return q.label_conflicts(read_table(spark, base, "churn_labels"))


def parse_subscription_dates(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Distinct (transaction, expiry) integer pairs as calendar dates with day distances."""
    cut = F.lit(as_date(cutoff))
    pairs = read_table(spark, base, "transactions").select(
        "transaction_date", "membership_expire_date").distinct()
    txn = yyyymmdd_to_date("transaction_date")
    exp = yyyymmdd_to_date("membership_expire_date")
    return pairs.select(
        "transaction_date", "membership_expire_date", txn.alias("txn_date"), exp.alias("expire_date"),
        F.datediff(cut, txn).alias("txn_days_before"), F.datediff(exp, cut).alias("expire_days_after"),
        F.coalesce(txn < cut, F.lit(False)).alias("before_cutoff"))


_DD = "(CASE WHEN length(CAST({c} AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END)"
PARSE_SUBSCRIPTION_DATES_SQL = f"""
SELECT transaction_date, membership_expire_date, {_DD.format(c='transaction_date')} AS txn_date,
  {_DD.format(c='membership_expire_date')} AS expire_date,
  CAST(date_diff('day', {_DD.format(c='transaction_date')}, DATE '2017-02-28') AS INTEGER) AS txn_days_before,
  CAST(date_diff('day', DATE '2017-02-28', {_DD.format(c='membership_expire_date')}) AS INTEGER) AS expire_days_after,
  coalesce({_DD.format(c='transaction_date')} < DATE '2017-02-28', false) AS before_cutoff
FROM (SELECT DISTINCT transaction_date, membership_expire_date FROM transactions)
"""
