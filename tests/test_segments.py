"""Segments by how an offer works: known groups are found, and measured on other customers."""

from __future__ import annotations

import os

import numpy as np
import pytest
from comparing import data_root
from pyspark.sql import functions as F

from retention.models.segments import response_segments
from retention.plans import model_jobs


def _trial(spark, n=8_000):
    # Made-up experiment: the offer helps customers with a high f0, and harms those without f1.
    rng = np.random.default_rng(2)
    f, t = rng.random((n, 3)).round(2), rng.integers(0, 2, n)
    missing = rng.random(n) < 0.3
    chance = 0.4 + t * (0.3 * (f[:, 0] > 0.6) - 0.3 * missing)
    y = (rng.random(n) < chance).astype(int)
    rows = [(i, float(a), None if m else float(b), float(c), int(d), int(e)) for i, ((a, b, c), m, d, e) in enumerate(zip(f, missing, t, y))]
    return spark.createDataFrame(rows + [(n, 0.1, 0.2, 0.3, 2, 0)], "trial_id long, f0 double, f1 double, f2 double, treatment long, outcome long")


def test_known_groups_are_found(spark):
    trial = _trial(spark)
    customers, described = response_segments(trial, ["f0", "f1", "f2"])
    segments = described.collect()
    assert [r.effect for r in segments] == sorted((r.effect for r in segments), reverse=True)
    assert "f0 > 0.6" in segments[0].conditions and "f1 is missing" in segments[-1].conditions
    assert segments[0].effect > 0.2 and segments[-1].effect < -0.2
    rows = customers.join(trial, "trial_id").toPandas()
    assert len(rows) == 8_000
    for _, own in rows.groupby("segment"):
        held = own[own["half"] == "measure"]
        treated, control = (held[held["treatment"] == a]["outcome"] for a in (1, 0))
        error = np.sqrt(treated.var(ddof=0) / len(treated) + control.var(ddof=0) / len(control))
        assert (len(treated), len(control)) == (own["n_treated"].iloc[0], own["n_control"].iloc[0]) and min(len(treated), len(control)) >= 50
        assert own["effect"].iloc[0] == pytest.approx(treated.mean() - control.mean()) and own["std_error"].iloc[0] == pytest.approx(error)


def test_measured_outcomes_move_nobody(spark):
    trial = _trial(spark, 3_000)
    before = response_segments(trial, ["f0", "f1", "f2"])[0].cache()
    measuring = before.where("half = 'measure'").select("trial_id", F.lit(1).alias("measures"))
    flipped = trial.join(measuring, "trial_id", "left").withColumn(
        "outcome", F.when(F.col("measures") == 1, 1 - F.col("outcome")).otherwise(F.col("outcome"))).drop("measures")
    after = response_segments(flipped, ["f0", "f1", "f2"])[0]
    assert before.select("trial_id", "half", "segment").exceptAll(after.select("trial_id", "half", "segment")).isEmpty()


def test_few_customers_are_one_segment(spark, tmp_path):
    out = model_jobs.offer_response_segments(spark, os.path.join(data_root(), "sf0.001"), str(tmp_path))
    assert out.select("segment").distinct().count() == 1
    assert [r.conditions for r in spark.read.parquet(str(tmp_path / "segments")).collect()] == ["everyone"]
    empty = response_segments(_trial(spark, 10).limit(0), ["f0"])[0]
    assert empty.isEmpty()
