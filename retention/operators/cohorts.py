"""Retention of members by the month of their first payment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.functions.dates import dated_before, yyyymmdd_to_date


def _month(day: Column) -> Column:
    """Months since year 0, so that months can be counted and compared."""
    return F.year(day) * 12 + F.month(day) - 1


def cohort_retention(transactions: DataFrame, last_month: str = "2017-06") -> DataFrame:
    """Per month of first payment and each later month: members still subscribed at its end, and what they paid.

    A subscription ends on the expiry date of the latest payment so far. As it holds from one payment to
    the next, every payment month adds one member where its subscription starts to count and takes it
    away where it stops; running totals over months give the numbers, and no member is repeated per month.
    Payments without a real date, or after ``last_month``, don't count; nor do rows without a member.
    """
    first_of_last = dt.date.fromisoformat(f"{last_month}-01")
    after = (first_of_last + dt.timedelta(days=32)).replace(day=1)
    end = first_of_last.year * 12 + first_of_last.month - 1
    paid, expiry = yyyymmdd_to_date("transaction_date"), yyyymmdd_to_date("membership_expire_date")
    monthly = (transactions.where(dated_before("transaction_date", after) & F.col("msno").isNotNull())
               .groupBy("msno", _month(paid).alias("month"))
               .agg(F.max(F.when(expiry.isNotNull(), F.struct(paid.alias("day"), expiry.alias("expiry")))).alias("latest"),
                    F.sum("actual_amount_paid").alias("paid")))
    own = Window.partitionBy("msno")
    later = own.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    # The next payment with an expiry date takes over; until then this one's counts, while it reaches past the month's end.
    until = F.least(_month(F.col("latest.expiry")), F.min(F.when(F.col("latest").isNotNull(), F.col("month"))).over(later), F.lit(end + 1))
    spans = monthly.select(F.min("month").over(own).alias("cohort"), "month", "paid", F.when(F.col("latest").isNotNull(), until).alias("until"))
    counts = F.col("until") > F.col("month")
    steps = F.array(F.struct("month", F.when(counts, 1).otherwise(0).alias("step"), "paid", (F.col("month") == F.col("cohort")).cast("int").alias("new")),
                    F.struct(F.when(counts, F.col("until")).alias("month"), F.lit(-1).alias("step"), F.lit(None).cast("bigint").alias("paid"),
                             F.lit(0).alias("new")))
    totals = spans.select("cohort", F.inline(steps)).where(F.col("month") <= end).groupBy("cohort", "month").agg(
        F.sum("step").alias("step"), F.sum("paid").alias("paid"), F.sum("new").alias("new"))
    # From here on there is one row per cohort and month.
    grid = totals.select("cohort").distinct().select("cohort", F.explode(F.sequence("cohort", F.lit(end))).alias("month"))
    so_far = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = grid.join(totals, ["cohort", "month"], "left").select(
        "cohort", "month", F.coalesce("paid", F.lit(0)).alias("revenue"), F.sum("new").over(so_far).alias("n_members"),
        F.sum("step").over(so_far).alias("n_active"))
    return rows.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"), "n_members", "n_active",
        (F.col("n_active") / F.col("n_members")).alias("retained_share"), "revenue")


_DATE = ("CASE WHEN length(CAST({c} AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")

COHORT_RETENTION_SQL = f"""
WITH t AS (SELECT msno, {_DATE.format(c='transaction_date')} AS day, {_DATE.format(c='membership_expire_date')} AS expiry,
             actual_amount_paid AS paid FROM transactions WHERE msno IS NOT NULL),
p AS (SELECT * FROM t WHERE day < DATE '2017-07-01'),
c AS (SELECT msno, CAST(date_trunc('month', min(day)) AS DATE) AS cohort_month FROM p GROUP BY msno),
e AS (SELECT cohort_month, CAST(unnest(generate_series(cohort_month, DATE '2017-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
      FROM (SELECT DISTINCT cohort_month FROM c)),
a AS (SELECT e.cohort_month, e.month, c.msno, max((p.day, p.expiry)) FILTER (WHERE p.expiry IS NOT NULL AND p.day <= last_day(e.month)) AS latest,
        sum(p.paid) FILTER (WHERE date_trunc('month', p.day) = e.month) AS paid
      FROM e JOIN c USING (cohort_month) JOIN p USING (msno) GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS n_members,
  count(*) FILTER (WHERE latest[2] > last_day(month)) AS n_active,
  count(*) FILTER (WHERE latest[2] > last_day(month)) / count(*) AS retained_share, CAST(coalesce(sum(paid), 0) AS BIGINT) AS revenue
FROM a GROUP BY cohort_month, month
"""
