"""What each member will pay, from a model of what members with the same past went on to pay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.functions.dates import as_date, yyyymmdd_to_date
from retention.models.boosting import Growth, fit_boosted
from retention.models.prep import feature_spec
from retention.models.trees import fit_inputs
from retention.operators.point_in_time import features_at

GROWTH = Growth(step_size=0.1, max_depth=5, subsampling=0.8, feature_fraction=0.8, of_number=True)
ROUNDS = 80
#: Amounts are learnt in thousands, so that their exact sums over billions of members fit into whole numbers.
THOUSAND = 1000.0


def _paid(transactions: DataFrame, first: dt.date, last: dt.date, name: str) -> DataFrame:
    """Sum paid by every member from ``first`` to ``last``, both included."""
    day = F.col("transaction_date")
    inside = day.between(int(first.strftime("%Y%m%d")), int(last.strftime("%Y%m%d"))) & yyyymmdd_to_date("transaction_date").isNotNull()
    return transactions.where(inside).groupBy("msno").agg(F.sum("actual_amount_paid").alias(name))


def revenue_forecast(members: DataFrame, transactions: DataFrame, user_logs: DataFrame, cutoff: str | dt.date, days: int) -> DataFrame:
    """Expected payments in the ``days`` after the cutoff, for everyone who has paid before it.

    The model learns from the latest stretch of as many days that is over at the cutoff, so nothing dated
    later plays a part. Without payments from before that stretch, members are expected to pay what they last did.
    """
    if days <= 0:
        raise ValueError("days must be positive")
    now, one = as_date(cutoff), dt.timedelta(days=1)
    before = now - dt.timedelta(days=days)
    recent = [_paid(transactions, c - dt.timedelta(days=days), c - one, "paid_lately").withColumn("cutoff", F.lit(c)) for c in (before, now)]
    rows = features_at(members, transactions, user_logs, [before, now]).join(recent[0].unionByName(recent[1]), ["cutoff", "msno"], "left") \
        .fillna({"paid_lately": 0}).persist()
    try:
        past = rows.where(F.col("cutoff") == F.lit(before)).join(_paid(transactions, before + one, now, "paid_next"), "msno", "left")
        past = past.withColumn("paid_next", F.coalesce("paid_next", F.lit(0)) / THOUSAND)
        present = rows.where(F.col("cutoff") == F.lit(now))
        if past.isEmpty():
            expected = F.col("paid_lately").cast("double")
        else:
            key = F.xxhash64("msno")
            inputs = fit_inputs(past, *feature_spec(past, exclude=("cutoff", "paid_next")), "paid_next", key)
            expected = fit_boosted(past, inputs, "paid_next", key, GROWTH, ROUNDS, seed=1337).margin(present) * THOUSAND
        return present.select("msno", F.greatest(expected, F.lit(0.0)).alias("expected_revenue"))
    finally:
        rows.unpersist()
