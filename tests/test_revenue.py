"""Revenue forecasts: close to what was paid, and blind to everything after the cutoff."""

from __future__ import annotations

import os

import pytest
from comparing import data_root
from pyspark.sql import functions as F

from retention.functions.dates import yyyymmdd_to_date
from retention.models.revenue import revenue_forecast
from retention.plans import model_jobs
from retention.sources.tables import read_table

TABLES = ("members", "transactions", "user_logs")


def test_forecast_is_near_what_was_paid(spark):
    base = os.path.join(data_root(), "sf0.1")
    out = model_jobs.member_revenue_forecast(spark, base).cache()
    assert out.columns == ["msno", "expected_revenue"] and out.where("expected_revenue < 0 OR expected_revenue IS NULL").isEmpty()
    t, day = read_table(spark, base, "transactions"), yyyymmdd_to_date("transaction_date")
    assert out.count() == t.where(day < "2017-02-28").select("msno").distinct().count() >= 10_000
    paid = t.where((day > "2017-02-28") & (day <= F.date_add(F.lit("2017-02-28").cast("date"), 90))).groupBy("msno").agg(F.sum("actual_amount_paid").alias("paid"))
    rows = out.join(paid, "msno", "left").fillna(0).toPandas().sort_values("expected_revenue", ascending=False)
    assert 0.5 < rows["expected_revenue"].sum() / rows["paid"].sum() < 2
    assert rows["paid"].iloc[:len(rows) // 2].sum() >= 0.75 * rows["paid"].sum()


def test_later_rows_change_nothing(spark, base):
    tables = [read_table(spark, base, name) for name in TABLES]
    dates = ("registration_init_time", "transaction_date", "date")
    known = [t.where(F.col(c) <= 20170228).repartition(3) for t, c in zip(tables, dates)]
    got, want = (revenue_forecast(*t, "2017-02-28", 90) for t in (known, tables))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_edges(spark, base):
    tables = [read_table(spark, base, name) for name in TABLES]
    with pytest.raises(ValueError):
        revenue_forecast(*tables, "2017-02-28", 0)
    assert revenue_forecast(*[t.limit(0) for t in tables], "2017-02-28", 90).isEmpty()
