"""Boosted trees, their explanations and the search for settings, on small made-up tables."""

from __future__ import annotations

import itertools
import math
import pickle

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from retention.models import boosting, trees
from retention.plans import model_jobs as mj

GROWTH = boosting.Growth(step_size=0.2, max_depth=3, subsampling=0.8, feature_fraction=0.8, min_instances=5)


def key():
    return F.xxhash64("id")


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((900, 4))
    rows = pd.DataFrame(x, columns=["a", "b", "c.d", "unused"])
    rows["kind"] = np.where(x[:, 1] > 0.5, "high", np.where(x[:, 1] < -1, "low", None))
    rows["y"] = (rng.random(900) < 1 / (1 + np.exp(-2 * x[:, 0] * (x[:, 2] > 0)))).astype(int)
    rows.loc[::6, "a"] = np.nan
    rows["unused"] = 1.0
    rows["id"] = range(900)
    return spark.createDataFrame(rows).withColumn("kind", F.when(F.col("kind") != "NaN", F.col("kind"))).cache()


@pytest.fixture(scope="module")
def inputs(table):
    return trees.fit_inputs(table, ["a", "b", "c.d", "unused"], ["kind"], "y", key())


def grown(table, inputs, rounds, model=None):
    blocks = boosting.boosting_blocks(table, inputs, "y", key(), F.col("id") % 5 != 0)

    def fit(rows):
        booster = boosting.Booster(rows, inputs, GROWTH, 1, model)
        booster.grow(rounds)
        return booster.model

    return trees.near_rows(blocks, fit), blocks.getNumPartitions()


def same(a, b):
    return all((getattr(a, c) == getattr(b, c)).all() for c in ("feature", "cut", "value", "weight"))


def test_trees_do_not_depend_on_where_rows_lie(table, inputs, monkeypatch):
    whole, one = grown(table, inputs, 20)
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 350)
    monkeypatch.setattr(trees, "MOST_SUMS", 2_000)
    spread, several = grown(table.orderBy(F.desc("id")).repartition(5), inputs, 20)
    assert (one, several) == (1, 3) and same(whole, spread)


def test_rows_reach_python_in_small_pieces(spark):
    rows = spark.range(25_000).select("id", (F.col("id") % 7).alias("x"), (F.col("id") % 2).alias("y"))
    blocks = boosting.boosting_blocks(rows, trees.fit_inputs(rows, ["x"], [], "y", key()), "y", key(), F.lit(True))
    sizes = blocks.map(lambda b: len(b["bins"])).collect()
    assert sum(sizes) == 25_000 and max(sizes) <= 10_000
    whole, = blocks.mapPartitions(trees.joined).collect()
    assert sorted(whole["key"]) == sorted(r[0] for r in rows.select(key()).collect()) and whole["bins"].shape == (25_000, 1)


@pytest.mark.parametrize("nodes", [1, 3, 500])
def test_sums_of_features_that_share_a_pass(nodes, monkeypatch):
    monkeypatch.setattr(trees, "MANY_ROWS", 1000)
    rng = np.random.default_rng(5)
    node, columns = rng.integers(nodes, size=3000), [rng.integers(size, size=3000).astype(np.uint8) for size in (2, 64, 1, 3, 64, 9)]
    values = np.stack([rng.integers(-2 ** 40, 2 ** 40, 3000), rng.integers(2 ** 30, size=3000), np.ones(3000, np.int64)], axis=1)
    expected = np.zeros((nodes, len(columns), 64, 3), np.int64)
    for i, column in enumerate(columns):
        np.add.at(expected, (node, i, column), values)
    assert (trees._bin_sums(values, node, nodes, columns, 64) == expected).all()


def test_only_splits_reach_the_driver(table, inputs, monkeypatch):
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 350)
    sent, collect = [], RDD.collect

    def counted(rdd):
        sent.append(collect(rdd))
        return sent[-1]

    monkeypatch.setattr(RDD, "collect", counted)
    _, several = grown(table, inputs, 2)
    # One node's sums over 5 inputs, 64 bins and 3 statistics take 7,680 bytes; both trees have up to 14 such nodes.
    assert several == 3 and 0 < sum(len(pickle.dumps(found)) for found in sent) < 14 * 1_000


def test_levels_read_only_what_a_tree_learns_from(table, inputs):
    blocks = boosting.boosting_blocks(table, inputs, "y", key(), F.col("id") % 5 != 0)
    booster = boosting.Booster(trees.LocalBlocks(blocks.collect()), inputs, GROWTH, 1)
    booster.grow()
    drawn = sum(((b["learn"] == 1) & (trees.drawn(b["key"], 1, 1) < GROWTH.subsampling)).sum() for b in blocks.collect())
    assert {len(v) for b in booster.learnt.blocks for v in b.values()} == {drawn} and drawn < 720
    assert {c for b in booster.learnt.blocks for c in b} == {"bins", "sums"}


def test_more_trees_extend_a_model(table, inputs):
    half, _ = grown(table, inputs, 9)
    longer, _ = grown(table, inputs, 9, half)
    full, _ = grown(table, inputs, 18)
    assert same(half, full.first(9)) and (longer.feature == full.feature).all() and longer.value == pytest.approx(full.value, abs=1e-5)


def expected_by_hand(model, x, known):
    """Margin of one row if only some inputs are known; splits on others go both ways."""
    threshold = trees.Trees(model.feature, model.cut).thresholds(model.inputs)

    def walk(t, n):
        f = model.feature[t, n]
        if f < 0:
            return model.value[t, n]
        if f in known:
            return walk(t, 2 * n + 2 if x[f] > threshold[t, n] else 2 * n + 1)
        return sum(model.weight[t, c] / model.weight[t, n] * walk(t, c) for c in (2 * n + 1, 2 * n + 2))

    return model.start + sum(walk(t, 0) for t in range(len(model)))


def test_contributions_equal_the_average_over_all_orders(table, inputs):
    model, _ = grown(table, inputs, 6)
    rows = table.where("id < 25").select(inputs.column(table).alias("x"), boosting.contributions(model, table).alias("parts"),
                                         model.margin(table).alias("margin")).collect()
    base = boosting.expected_margin(model)
    for r in rows:
        x = [trees.MISSING if v is None or math.isnan(v) else v for v in r.x]
        want = np.zeros(len(x))
        for order in itertools.permutations(range(len(x))):
            for i, f in enumerate(order):
                want[f] += expected_by_hand(model, x, order[:i + 1]) - expected_by_hand(model, x, order[:i])
        assert r.parts == pytest.approx(want / math.factorial(len(x)), abs=1e-9)
        assert r.margin == pytest.approx(base + sum(r.parts), abs=1e-9) and r.parts[3] == 0
    assert boosting.Boosted.from_meta(model.meta()).meta() == model.meta()


def test_leaves_share_the_values_that_explain_them(inputs):
    """A tree with 32 leaves, each five splits deep, is explained by fewer values a row than one for every split on every path."""
    feature = np.where(np.arange(63) < 31, np.arange(63) % 3, -1)[None].astype(np.int32)
    weight = (320.0 / 2 ** np.floor(np.log2(np.arange(63) + 1)))[None]
    branches, table = boosting._branches(boosting.Boosted(inputs, 0.0, feature, np.ones_like(feature), np.ones(feature.shape), weight))
    assert len(branches) == 8 and len(table) == sum(len(b.inputs) for b in branches) <= 8 * 3


def test_columns_that_are_missing_or_new(table, inputs):
    model, _ = grown(table, inputs, 6)
    bare = table.select("id", F.lit("never seen").alias("kind"))
    assert {r.m for r in bare.select(model.margin(bare).alias("m")).collect()} == {
        r.m for r in table.limit(1).select(*[F.lit(None).cast("double").alias(c) for c in ("a", "b", "c.d", "unused", "kind")])
        .transform(lambda d: d.select(model.margin(d).alias("m"))).collect()}


def test_thousands_of_categories(spark):
    rows = spark.range(6_000).selectExpr("id", "concat('c', id % 2000) AS kind", "cast(id % 2000 < 100 AS int) AS y")
    known = trees.fit_inputs(rows, [], ["kind"], "y", key())
    assert len(known.categories["kind"]) == trees.MOST_CATEGORIES and known.categories["kind"] == sorted(
        known.categories["kind"], key=lambda c: (int(c[1:]) < 100, c))


def test_explanations_add_up(spark, base, tmp_path):
    out = mj.churn_score_explanations(spark, base, out_dir=str(tmp_path))
    assert out.columns == ["msno", "feature", "contribution", "baseline", "score"]
    n = out.select("msno").distinct().count()
    model = mj.fitted_risk_model(spark, base)
    assert out.count() == n * len(model.feature_names) == mj.train_risk_model(spark, base).count() * len(model.feature_names)
    sums = out.groupBy("msno").agg((F.first("baseline") + F.sum("contribution") - F.first("score")).alias("gap"), F.count_distinct("score").alias("n"))
    assert sums.where("abs(gap) > 1e-6 OR n <> 1").count() == 0
    drivers = [r.mean_abs_contribution for r in spark.read.parquet(str(tmp_path / "drivers")).collect()]
    assert len(drivers) == 15 and drivers == sorted(drivers, reverse=True)


def test_importance_and_sweep(spark, base, tmp_path):
    rows = mj.permutation_feature_importance(spark, base, top=10).collect()
    assert len(rows) == 10 and [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)
    assert "gender" in [r.feature for r in mj.permutation_feature_importance(spark, base).collect()]
    trials = mj.risk_hyperparameter_sweep(spark, base, n_trials=2, rounds=20, metric="brier", out_dir=str(tmp_path)).collect()
    assert len(trials) == 2 and [r.chosen for r in sorted(trials, key=lambda r: r.holdout_metric)] == [True, False]
    with pytest.raises(ValueError):
        mj.risk_hyperparameter_sweep(spark, base, metric="bogus")
