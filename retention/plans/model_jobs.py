"""Training, scoring and reporting jobs of the churn, survival and uplift tracks.

Fitted models and feature snapshots are written under a folder of the shared checkpoint
location named after the job and a digest of its input files, so jobs over the same
inputs reuse them (a scoring job loads the persisted model instead of refitting) and a
changed input gets fresh ones. Every output folder can also be given explicitly.
"""

from __future__ import annotations

import datetime as dt
import functools
import math
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.functions.dates import DEFAULT_CUTOFF, as_date
from retention.functions.hashing import hash_uniform
from retention.models import risk as risk_models
from retention.models import survival as surv_models
from retention.models import uplift as uplift_models
from retention.models.boosting import Growth, contributions, expected_margin, fit_boosted
from retention.models.prep import feature_spec
from retention.models.revenue import revenue_forecast
from retention.models.search import run_trials
from retention.models.segments import response_segments
from retention.models.trees import FORMAT, fit_inputs
from retention.operators import features as feat
from retention.operators import quality
from retention.operators import risk_metrics as rm
from retention.operators import survival_metrics as sm
from retention.operators import uplift_metrics as um
from retention.operators.point_in_time import cancels_after, features_at, month_ends
from retention.operators.ranking import rank_rows
from retention.operators.splits import random_split
from retention.session import cut_lineage, job_folder, path_exists
from retention.sources.tables import SUBSCRIPTION_TABLES, csv_path, feature_columns, load_subscription, read_table, read_trial, table_path

SUBSCRIPTION_INPUTS = SUBSCRIPTION_TABLES


def _inputs(base: str, names) -> list[str]:
    return [path(base, n) for n in names for path in (table_path, csv_path)]


def _settings_tag(*parts) -> str:
    """Digest of the settings a persisted model depends on, so changed settings refit."""
    import hashlib
    return hashlib.sha1(repr(parts).encode()).hexdigest()[:10]


# ---------------------------------------------------------------- feature sets

def churn_feature_rows(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Labelled feature rows at the cutoff (one per member), materialised once per input."""
    folder = os.path.join(job_folder(spark, "churn_features", *_inputs(base, SUBSCRIPTION_INPUTS)),
                          f"cutoff={cutoff}")
    if not path_exists(spark, os.path.join(folder, "_SUCCESS")):
        t = load_subscription(spark, base)
        rows = risk_models.labelled_features(t["members"], t["transactions"], t["user_logs"],
                                             t["churn_labels"], cutoff)
        rows.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def feature_snapshot_write(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF,
                           out_dir: str | None = None) -> DataFrame:
    """Write the labelled feature matrix as the ``cutoff=`` partition of a dataset.

    Dynamic partition overwrite replaces only this cutoff's partition on a rerun; other
    cutoffs already in the dataset stay. Returns the written partition.
    """
    out = out_dir or job_folder(spark, "feature_snapshots", *_inputs(base, SUBSCRIPTION_INPUTS))
    rows = churn_feature_rows(spark, base, cutoff).withColumn("cutoff", F.lit(cutoff))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("cutoff").parquet(out)
    return spark.read.parquet(out).where(F.col("cutoff") == cutoff)


def build_churn_feature_set(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF,
                            out_dir: str | None = None, mode: str = "report") -> DataFrame:
    """Validate the raw tables, then build and write the labelled feature set with its cutoff.

    The validation report is written next to the features; ``mode="raise"`` stops the
    build when any declared check fails.
    """
    out = out_dir or job_folder(spark, "churn_feature_set", *_inputs(base, SUBSCRIPTION_INPUTS))
    report = quality.validate_subscription(load_subscription(spark, base), mode)
    report.write.mode("overwrite").parquet(os.path.join(out, "validation"))
    return feature_snapshot_write(spark, base, cutoff, os.path.join(out, "features"))


# ---------------------------------------------------------------- churn risk

def _risk_data(spark, base, cutoff=DEFAULT_CUTOFF, seed=1337) -> DataFrame:
    ids = read_table(spark, base, "churn_labels").select("msno").distinct()
    return risk_models.with_split(churn_feature_rows(spark, base, cutoff), seed, ids=ids)


def fitted_risk_model(spark: SparkSession, base: str, estimator: str = "boosted_fast",
                      calibration: str = "isotonic", cutoff: str = DEFAULT_CUTOFF) -> risk_models.RiskModel:
    """The persisted churn model for these inputs, fitted and saved on first use."""
    if estimator not in risk_models.PRESETS:
        raise ValueError(f"unknown estimator {estimator!r}")
    folder = os.path.join(job_folder(spark, "risk_model", *_inputs(base, SUBSCRIPTION_INPUTS)),
                          f"{estimator}-{calibration}-{cutoff}-"
                          f"{_settings_tag(FORMAT, risk_models.PRESETS[estimator])}")
    if path_exists(spark, os.path.join(folder, "meta")):
        return risk_models.RiskModel.load(folder)
    model = risk_models.fit_risk_model(_risk_data(spark, base, cutoff), estimator, calibration)
    model.save(folder)
    return model


def listening_model_rows(user_logs: DataFrame, members: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Listening-only model inputs for the given members (zero totals when they have no history)."""
    lf = feat.listening_columns(user_logs, cutoff)
    rows = members.select("msno").distinct().join(lf, "msno", "left")
    return feat.derived_features(rows.fillna(feat.listening_fills()))


def fitted_listening_model(spark: SparkSession, base: str, estimator: str = "boosted_fast",
                           calibration: str = "isotonic", cutoff: str = DEFAULT_CUTOFF) -> risk_models.RiskModel:
    """The persisted churn model over listening summaries alone, fitted and saved on first use.

    It is what a stream of play events can feed: every input is derived from per-day
    listening rows, so a member can be scored from the stream without other tables.
    """
    if estimator not in risk_models.PRESETS:
        raise ValueError(f"unknown estimator {estimator!r}")
    folder = os.path.join(job_folder(spark, "listening_churn_model", *_inputs(base, ("user_logs", "churn_labels"))),
                          f"{estimator}-{calibration}-{cutoff}-{_settings_tag(FORMAT, risk_models.PRESETS[estimator])}")
    if path_exists(spark, os.path.join(folder, "meta")):
        return risk_models.RiskModel.load(folder)
    t = load_subscription(spark, base)
    labels = risk_models.clean_labels(t["churn_labels"])
    data = listening_model_rows(t["user_logs"], labels, cutoff).join(labels, "msno")
    model = risk_models.fit_risk_model(risk_models.with_split(data), estimator, calibration)
    model.save(folder)
    return model


def boosted_churn_classifier(spark: SparkSession, base: str, estimator: str = "boosted_fast") -> DataFrame:
    """Raw boosted-tree churn probability for every labelled member, with its split."""
    data = _risk_data(spark, base)
    model = fitted_risk_model(spark, base, estimator)
    return model.predict(data, ["msno", "split"]).select("msno", "split", "p_raw")


def train_risk_model(spark: SparkSession, base: str, estimator: str = "boosted_fast",
                     calibration: str = "isotonic", out_dir: str | None = None) -> DataFrame:
    """Fit, calibrate, score; write test scores, metric bundle and calibration table."""
    data = _risk_data(spark, base)
    model = fitted_risk_model(spark, base, estimator, calibration)
    scored = model.predict(data, ["msno", "split", "is_churn"]).select("msno", "split", "p_churn", "is_churn")
    out = out_dir or job_folder(spark, "train_risk_model", *_inputs(base, SUBSCRIPTION_INPUTS))
    test = scored.where(F.col("split") == "test").withColumn("run_id", F.lit(model.run_id))
    test.write.mode("overwrite").parquet(os.path.join(out, "test_scores"))
    saved = spark.read.parquet(os.path.join(out, "test_scores"))
    rm.risk_metric_bundle(saved, ["run_id"]).write.mode("overwrite").parquet(os.path.join(out, "metrics"))
    rm.calibration_table(saved, ["run_id"]).write.mode("overwrite").parquet(os.path.join(out, "calibration"))
    return scored


def churn_score_explanations(spark: SparkSession, base: str, estimator: str = "boosted_fast", top: int = 15,
                             out_dir: str | None = None) -> DataFrame:
    """What every model input adds to each labelled member's churn score, in log odds before calibration.

    Contributions are Shapley values and add up, with the baseline, to the score. The ``top`` inputs by mean absolute
    contribution are written to ``drivers``, the strongest first.
    """
    data = _risk_data(spark, base)
    model = fitted_risk_model(spark, base, estimator).booster
    names = F.array(*[F.lit(name) for name in model.inputs.names])
    rows = data.select("msno", model.margin(data).alias("score"), contributions(model, data).alias("parts"))
    long = rows.select("msno", "score", F.posexplode("parts").alias("i", "contribution")).select(
        "msno", names[F.col("i")].alias("feature"), "contribution", F.lit(expected_margin(model)).alias("baseline"), "score")
    out = out_dir or job_folder(spark, "churn_score_explanations", *_inputs(base, SUBSCRIPTION_INPUTS))
    long.write.mode("overwrite").parquet(os.path.join(out, "contributions"))
    written = spark.read.parquet(os.path.join(out, "contributions"))
    strength = written.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    (strength.orderBy(F.desc("mean_abs_contribution"), "feature").limit(top).coalesce(1)
     .write.mode("overwrite").parquet(os.path.join(out, "drivers")))
    return written


def permutation_feature_importance(spark: SparkSession, base: str, seed: int = 7, top: int | None = None) -> DataFrame:
    """Drop in test AUC when one model input's values are shuffled across the test rows, largest drop first.

    The permutation pairs row ranks from two independent seeded hash orders (exact ranks
    from the rank kernel): one join on rank gives every test row a donor row, and one
    ``inline`` emits the unshuffled row plus one copy per input with that input taken
    from the donor. All copies are scored once, written and evaluated by one grouped AUC, so
    the plan stays one join wide however many inputs there are. ``top`` keeps the first inputs only.
    """
    data = _risk_data(spark, base)
    model = fitted_risk_model(spark, base)
    test = data.where(F.col("split") == "test")
    feats = model.feature_names
    a = rank_rows(test.withColumn("_u", hash_uniform(F.col("msno"), seed)), [], [("_u", False), ("msno", False)],
                  rank_col="_pos")
    b = rank_rows(test.select("msno", *feats).withColumn("_u", hash_uniform(F.col("msno"), seed + 1)), [],
                  [("_u", False), ("msno", False)], rank_col="_pos")
    donors = b.select("_pos", *[F.col(f"`{f}`").alias(f"_donor_{i}") for i, f in enumerate(feats)])
    joined = a.join(donors, "_pos")
    cols = ["msno", "is_churn", *feats]

    def variant(label: str, swap: int | None):
        vals = [(F.col(f"_donor_{swap}") if swap is not None and c == feats[swap] else F.col(f"`{c}`")).alias(c) for c in cols]
        return F.struct(F.lit(label).alias("feature"), *vals)

    copies = F.array(variant("(none)", None), *[variant(f, i) for i, f in enumerate(feats)])
    scored = cut_lineage(model.predict(joined.select(F.inline(copies)), ["feature", "msno", "is_churn"]))
    # One AUC per feature plus the baseline: bounded by the feature count, not the data.
    aucs = {r.feature: r.auc for r in
            rm.auc_and_ap(scored, ["feature"], "p_churn", "is_churn").select("feature", "auc").collect()}
    base_auc = aucs["(none)"]
    drop = lambda f: None if base_auc is None or aucs[f] is None else base_auc - aucs[f]
    rows = sorted(((f, base_auc, aucs[f], drop(f)) for f in feats), key=lambda r: (r[3] is None, -(r[3] or 0), r[0]))
    return spark.createDataFrame(rows[:top], "feature string, baseline_auc double, permuted_auc double, importance double").coalesce(1)


#: Search space of the hyper-parameter sweep.
SWEEP_SPACE = [
    ("step_size", "log", 0.01, 0.2),
    ("max_depth", "int", 3, 7),
    ("subsampling", "float", 0.6, 1.0),
    ("feature_fraction", "choice", [0.6, 0.8, 1.0]),
    ("min_instances", "int", 5, 50),
]


#: What a sweep may go by, and whether more of it is better.
SWEEP_METRICS = {"auc": True, "pr_auc": True, "decile_lift": True, "brier": False, "ece": False}


def risk_hyperparameter_sweep(spark: SparkSession, base: str, n_trials: int = 3, seed: int = 1337,
                              space=SWEEP_SPACE, rounds: int = 800, patience: int = 10, parallelism: int = 3,
                              metric: str = "auc", seconds: float | None = None, out_dir: str | None = None) -> DataFrame:
    """Seeded search that learns from finished trials; trials run as concurrent Spark jobs over one cached frame.

    Early stopping uses the first half of the validation slice and the trial is scored by ``metric`` on the
    second half, so the reported score is not the one the stopping rule optimised. No trial starts after ``seconds``. The best
    setting is then refitted with the whole validation slice for stopping and calibrated; that
    model is saved in ``best_model``, the trials in ``trials``. ``chosen`` marks its row.
    """
    if metric not in SWEEP_METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose one of {sorted(SWEEP_METRICS)}")
    data = _risk_data(spark, base).persist()
    halves = random_split(data.where(F.col("split") == "val").select("msno"), "msno", (0.5, 0.0), seed + 1)
    halved = data.join(halves.withColumnRenamed("split", "_half"), "msno", "left").withColumn(
        "split", F.when(F.col("_half") == "test", "holdout").otherwise(F.col("split"))).drop("_half").persist()
    preset = lambda settings: risk_models.BoostedPreset(**settings, rounds=rounds, patience=patience)
    found = {}

    def value(settings: dict) -> float | None:
        m = risk_models.fit_risk_model(halved, preset=preset(settings), calibration="none", seed=seed)
        scored = m.predict(halved.where(F.col("split") == "holdout"), ["msno", "is_churn"])
        result = rm.risk_metric_bundle(scored.withColumn("run_id", F.lit(0)), ["run_id"], "p_raw").first()
        found[repr(settings)] = result
        got = result and result[metric]
        return None if got is None else got if SWEEP_METRICS[metric] else -got

    out = out_dir or job_folder(spark, "risk_sweep", *_inputs(base, SUBSCRIPTION_INPUTS))
    try:
        trials = run_trials(space, value, n_trials, seed, parallelism, seconds)
        best = max(range(len(trials)), key=lambda i: -math.inf if trials[i][1] is None else trials[i][1])
        risk_models.fit_risk_model(data, preset=preset(trials[best][0]), seed=seed).save(os.path.join(out, "best_model"))
    finally:
        halved.unpersist()
        data.unpersist()
    rows = []
    for i, (settings, _) in enumerate(trials):
        p, result = preset(settings), found[repr(settings)]
        rows.append((i, p.step_size, p.max_depth, p.subsampling, float(p.feature_fraction), p.min_instances,
                     result and result["auc"], metric, result and result[metric], i == best))
    table = spark.createDataFrame(rows, "trial long, step_size double, max_depth long, subsampling double, feature_fraction double, "
                                        "min_instances long, holdout_auc double, metric string, holdout_metric double, chosen boolean")
    table.write.mode("overwrite").parquet(os.path.join(out, "trials"))
    return spark.read.parquet(os.path.join(out, "trials"))


#: How the backtest's models grow; without rows to stop by, their number of trees is fixed.
BACKTEST_GROWTH, BACKTEST_ROUNDS = Growth(step_size=0.1, max_depth=4, subsampling=0.8, feature_fraction=0.8), 80


def walk_forward_backtest(spark: SparkSession, base: str, first: str = "2016-06-30", last: str = "2017-02-28", warm_up: int = 3,
                          days: int = 30, out_dir: str | None = None) -> DataFrame:
    """How well churn scores would have held up: at every month end a model of the past scores all paying members.

    A cutoff's model learns from earlier month ends whose outcomes were complete by then, that is ``days`` after them;
    the first ``warm_up`` month ends only train. Nothing dated after a cutoff can change its scores. Quality metrics and
    calibration tables of every cutoff are written next to the scores.
    """
    t = {name: read_table(spark, base, name) for name in ("members", "transactions", "user_logs")}
    cutoffs = month_ends(as_date(first), as_date(last))
    out = out_dir or job_folder(spark, "walk_forward_backtest", *_inputs(base, ("members", "transactions", "user_logs")))
    cancels = cancels_after(t["transactions"], cutoffs, days).withColumn("cancelled", F.lit(1).cast("bigint"))
    rows = features_at(t["members"], t["transactions"], t["user_logs"], cutoffs).join(cancels, ["cutoff", "msno"], "left").fillna({"cancelled": 0})
    rows.write.mode("overwrite").partitionBy("cutoff").parquet(os.path.join(out, "features"))
    rows = spark.read.parquet(os.path.join(out, "features"))
    key = F.xxhash64("cutoff", "msno")

    def scored(cutoff) -> DataFrame:
        past = rows.where(F.col("cutoff").isin([c for c in cutoffs if c + dt.timedelta(days=days) <= cutoff]))
        inputs = fit_inputs(past, *feature_spec(past, exclude=("cutoff", "cancelled")), "cancelled", key)
        model = fit_boosted(past, inputs, "cancelled", key, BACKTEST_GROWTH, BACKTEST_ROUNDS, seed=1337)
        now = rows.where(F.col("cutoff") == cutoff)
        return now.select("cutoff", "msno", "cancelled", model.probability(now).alias("p_cancel"))

    with ThreadPoolExecutor(max_workers=3) as pool:
        parts = list(pool.map(scored, cutoffs[warm_up:]))
    functools.reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(os.path.join(out, "scores"))
    scores = spark.read.parquet(os.path.join(out, "scores"))
    rm.risk_metric_bundle(scores, ["cutoff"], "p_cancel", "cancelled").write.mode("overwrite").parquet(os.path.join(out, "metrics"))
    rm.calibration_table(scores, ["cutoff"], "p_cancel", "cancelled").write.mode("overwrite").parquet(os.path.join(out, "calibration"))
    return scores


def member_revenue_forecast(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF, days: int = 90) -> DataFrame:
    """What every member who has paid before the cutoff will pay in the days after it."""
    return revenue_forecast(*[read_table(spark, base, name) for name in ("members", "transactions", "user_logs")], cutoff, days)


# ---------------------------------------------------------------- survival

def survival_frame(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF, horizon: int = 90,
                   seed: int = 1337) -> DataFrame:
    """Member features at the cutoff inner-joined with censored labels; 80/20 split."""
    t = load_subscription(spark, base)
    feats = feat.feature_matrix(risk_models.latest_registration(t["members"], cutoff), t["transactions"],
                                t["user_logs"], cutoff)
    labels = feat.survival_labels(t["transactions"], cutoff, horizon)
    rows = feats.join(labels, "msno", "inner")
    return rows.join(random_split(rows.select("msno"), "msno", (0.8, 0.0), seed), "msno")


def fitted_survival_model(spark: SparkSession, base: str, estimator: str = "cox", horizon: int = 90):
    if estimator not in surv_models.ESTIMATORS:
        raise ValueError(f"unknown estimator {estimator!r}")
    folder = os.path.join(job_folder(spark, "survival_model", *_inputs(base, ("members", "transactions",
                                                                               "user_logs"))),
                          f"{estimator}-{horizon}-{_settings_tag(FORMAT, surv_models.fit_cox.__defaults__, surv_models.fit_forest.__defaults__)}")
    if path_exists(spark, os.path.join(folder, "meta")):
        return surv_models.load_survival(folder)
    data = survival_frame(spark, base, horizon=horizon)
    model = surv_models.fit_survival(data.where(F.col("split") == "train"), estimator, horizon)
    model.save(folder)
    return model


def _survival_predictions(spark, base, estimator, horizon=90) -> tuple[DataFrame, DataFrame]:
    data = survival_frame(spark, base, horizon=horizon)
    model = fitted_survival_model(spark, base, estimator, horizon)
    hs = surv_models.horizon_grid(horizon)
    test = data.where(F.col("split") == "test")
    pred = model.predict(test.withColumnRenamed("event_observed", "event"), hs,
                         ["msno", "duration_days", "event"])
    pred = surv_models.add_risk(pred).select("msno", "duration_days", "event", "s_1", "s_2", "s_3", "risk_score")
    train = data.where(F.col("split") == "train").select("msno", "duration_days",
                                                         F.col("event_observed").alias("event"))
    return pred, train


def train_survival_model(spark: SparkSession, base: str, estimator: str = "cox", horizon: int = 90,
                         out_dir: str | None = None) -> DataFrame:
    """Censored labels -> fit on train -> S(t) at three horizons for test -> metrics."""
    pred, train = _survival_predictions(spark, base, estimator, horizon)
    out = out_dir or job_folder(spark, "train_survival_model", *_inputs(base, ("members", "transactions",
                                                                                "user_logs")))
    pred.write.mode("overwrite").parquet(os.path.join(out, "test_predictions"))
    saved = spark.read.parquet(os.path.join(out, "test_predictions"))
    hs = surv_models.horizon_grid(horizon)
    ren = saved.select("msno", "duration_days", "event", "risk_score",
                       *[F.col(f"s_{i + 1}").alias(f"s_{h}d") for i, h in enumerate(hs)])
    sm.survival_metric_bundle(train.withColumn("run_id", F.lit(estimator)), ren.withColumn("run_id", F.lit(estimator)),
                              horizons=hs, surv_cols=[f"s_{h}d" for h in hs]) \
        .write.mode("overwrite").parquet(os.path.join(out, "metrics"))
    return saved


def member_cancel_outlook(spark: SparkSession, base: str, days=(14, 30, 45, 50, 60, 90), cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every member's probability of cancelling within each number of days after the cutoff."""
    if not days or any(not 1 <= d <= 90 for d in days):
        raise ValueError("days must be whole numbers from 1 to 90, at least one")
    t = load_subscription(spark, base)
    rows = feat.feature_matrix(risk_models.latest_registration(t["members"], cutoff), t["transactions"], t["user_logs"], cutoff)
    stay = fitted_survival_model(spark, base).predict(rows, days, ["msno"])
    cells = F.array(*[F.struct(F.lit(int(d)).alias("day"), (1.0 - F.col(f"s_{i + 1}")).alias("p_cancel")) for i, d in enumerate(days)])
    return stay.select("msno", F.inline(cells))


def cox_survival_model(spark: SparkSession, base: str) -> DataFrame:
    return _survival_predictions(spark, base, "cox")[0]


def discrete_time_survival_forest(spark: SparkSession, base: str) -> DataFrame:
    return _survival_predictions(spark, base, "forest")[0]


# ---------------------------------------------------------------- uplift

def experiment_rows(spark: SparkSession, base: str) -> DataFrame:
    return uplift_models.experiment_folds(read_trial(spark, base))


def fitted_uplift_model(spark: SparkSession, base: str, learner: str = "t"):
    if learner not in uplift_models.LEARNERS:
        raise ValueError(f"unknown learner {learner!r}")
    folder = os.path.join(job_folder(spark, "uplift_model", *_inputs(base, ["trial_customers"])),
                          f"{learner}-{_settings_tag(FORMAT, uplift_models.GROWTH, uplift_models.fit_uplift.__defaults__)}")
    if path_exists(spark, os.path.join(folder, "meta")):
        return uplift_models.load_uplift(folder)
    rows = experiment_rows(spark, base)
    model = uplift_models.fit_uplift(rows.where(F.col("fold") != 0), learner)
    model.save(folder)
    return model


def _uplift_scores(spark, base, learner) -> DataFrame:
    rows = experiment_rows(spark, base)
    model = fitted_uplift_model(spark, base, learner)
    return model.predict(rows.where(F.col("fold") == 0), ["trial_id", "treatment", "outcome"]) \
        .select("trial_id", "uplift", "treatment", "outcome")


def train_uplift_model(spark: SparkSession, base: str, learner: str = "t", out_dir: str | None = None) -> DataFrame:
    """Fit on folds 1-4, score fold 0; write scores, metric bundle and Qini curve."""
    scores = _uplift_scores(spark, base, learner)
    out = out_dir or job_folder(spark, "train_uplift_model", *_inputs(base, ["trial_customers"]))
    scores.write.mode("overwrite").parquet(os.path.join(out, learner, "test_scores"))
    saved = spark.read.parquet(os.path.join(out, learner, "test_scores")).withColumn("run_id", F.lit(learner))
    um.uplift_metric_bundle(saved).write.mode("overwrite").parquet(os.path.join(out, learner, "metrics"))
    um.qini_curve(saved).write.mode("overwrite").parquet(os.path.join(out, learner, "qini_curve"))
    return saved.drop("run_id")


def t_learner_uplift(spark: SparkSession, base: str) -> DataFrame:
    return _uplift_scores(spark, base, "t")


def x_learner_uplift(spark: SparkSession, base: str) -> DataFrame:
    return _uplift_scores(spark, base, "x")


def dr_learner_uplift(spark: SparkSession, base: str) -> DataFrame:
    return _uplift_scores(spark, base, "dr")


def causal_forest_uplift(spark: SparkSession, base: str) -> DataFrame:
    return _uplift_scores(spark, base, "forest")


#: Names under which learners are compared.
COMPARED_LEARNERS = {"t_learner": "t", "x_learner": "x", "dr_learner": "dr", "causal_forest": "forest"}


def uplift_learner_comparison(spark: SparkSession, base: str, learners: Sequence[str] = tuple(COMPARED_LEARNERS),
                              out_dir: str | None = None) -> DataFrame:
    """Every learner's uplift for every customer of the experiment, from models that never saw that customer.

    Metrics over all rows are written for each learner, with the one of the largest Qini coefficient marked as ``chosen``;
    that learner is fitted on all rows and saved in ``best_model``.
    """
    if not learners or set(learners) - set(COMPARED_LEARNERS):
        raise ValueError(f"learners must be some of {sorted(COMPARED_LEARNERS)}")
    rows = experiment_rows(spark, base).persist()
    folds = sorted(r.fold for r in rows.select("fold").distinct().collect())

    def scored(task: tuple[str, int]) -> DataFrame:
        name, fold = task
        model = uplift_models.fit_uplift(rows.where(F.col("fold") != fold), COMPARED_LEARNERS[name])
        out = model.predict(rows.where(F.col("fold") == fold), ["trial_id", "fold", "treatment", "outcome"])
        return out.select(F.lit(name).alias("learner"), "trial_id", "fold", "uplift", "treatment", "outcome")

    out = out_dir or job_folder(spark, "uplift_learner_comparison", *_inputs(base, ["trial_customers"]))
    try:
        with ThreadPoolExecutor(max_workers=6) as pool:
            parts = list(pool.map(scored, [(name, fold) for name in dict.fromkeys(learners) for fold in folds]))
        functools.reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(os.path.join(out, "scores"))
        scores = spark.read.parquet(os.path.join(out, "scores"))
        metrics = um.uplift_metric_bundle(scores.withColumnRenamed("learner", "run_id")).withColumnRenamed("run_id", "learner").toPandas()
        best = metrics.sort_values(["qini", "learner"], ascending=[False, True])["learner"].iloc[0]
        metrics["chosen"] = metrics["learner"] == best
        spark.createDataFrame(metrics).coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "metrics"))
        uplift_models.fit_uplift(rows, COMPARED_LEARNERS[best]).save(os.path.join(out, "best_model"))
    finally:
        rows.unpersist()
    return scores


def offer_response_segments(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Which kinds of customers the offer helps: every customer with its segment and the effect measured there.

    The segments themselves, with their conditions in words, are written with the largest effect first.
    """
    trial = read_trial(spark, base)
    customers, described = response_segments(trial, feature_columns(trial))
    out = out_dir or job_folder(spark, "offer_response_segments", *_inputs(base, ["trial_customers"]))
    described.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "segments"))
    return customers


# ---------------------------------------------------------------- scoring and report

SCORE_MEANING = {
    "risk": "probability of churn",
    "uplift": "increase in retention probability if treated",
    "survival": "probability of cancelling within the horizon",
}


def score_batch(df: DataFrame, model, track: str, id_col: str, horizon: int | None = None) -> DataFrame:
    """Score feature rows with a persisted model of one track; stateless, so valid on streams."""
    if track not in SCORE_MEANING:
        raise ValueError(f"unknown track {track!r}")
    if track == "risk":
        s = model.predict(df, [id_col]).select(id_col, F.col("p_churn").alias("score"))
    elif track == "uplift":
        s = model.predict(df, [id_col]).select(id_col, F.col("uplift").alias("score"))
    else:
        if horizon is None:
            raise ValueError("the survival track needs a horizon")
        s = model.predict(df, [horizon], [id_col]).select(id_col, (1.0 - F.col("s_1")).alias("score"))
    return s.select(F.col(id_col).cast("string").alias("customer_id"), "score", F.lit(track).alias("track"),
                    F.lit(model.run_id).alias("run_id"), F.lit(SCORE_MEANING[track]).alias("score_meaning"))


def batch_scoring(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Score every member (risk and 45-day survival tracks) and every trial customer (uplift)."""
    t = load_subscription(spark, base)
    members = feat.feature_matrix(risk_models.latest_registration(t["members"], cutoff), t["transactions"],
                                  t["user_logs"], cutoff)
    risk = score_batch(members, fitted_risk_model(spark, base), "risk", "msno")
    survival = score_batch(members, fitted_survival_model(spark, base), "survival", "msno", horizon=45)
    uplift = score_batch(read_trial(spark, base), fitted_uplift_model(spark, base), "uplift", "trial_id")
    return risk.unionByName(survival).unionByName(uplift)


def retention_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end: features, the three tracks, campaign simulation; every table written.

    Returns one row per written table with its location and row count.
    """
    from retention.operators import policy as pol
    out = out_dir or job_folder(spark, "retention_report", *_inputs(
        base, (*SUBSCRIPTION_INPUTS, "trial_customers", "campaign_population")))
    tables = {
        "features": build_churn_feature_set(spark, base, out_dir=os.path.join(out, "feature_set")),
        "risk_scores": train_risk_model(spark, base, out_dir=os.path.join(out, "risk")),
        "survival_predictions": train_survival_model(spark, base, out_dir=os.path.join(out, "survival")),
        "uplift_scores": train_uplift_model(spark, base, out_dir=os.path.join(out, "uplift")),
        "policy_comparison": pol.campaign_comparison(read_table(spark, base, "campaign_population"),
                                                     (100_000, 250_000, 500_000)),
    }
    rows = []
    for name, df in tables.items():
        path = os.path.join(out, "tables", name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, path string, n_rows bigint")
