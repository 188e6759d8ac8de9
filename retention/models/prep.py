"""Model-input preparation fitted on training rows only, persisted with the model.

The preparation is a pyspark.ml ``Pipeline``: missing-value indicators, one-hot columns for
string categories (vocabulary from the training rows, first category dropped, NULL = all
zeros), median imputation (``Imputer``, approximate quantiles) and vector assembly. Saving
the fitted ``PipelineModel`` saves the feature list and every fitted constant with it, so
serving applies exactly the training-time preparation.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, ImputerModel, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.operators.prep import categories

ID_COLUMNS = ("msno", "customer_id", "trial_id", "split", "fold", "cell")


def feature_spec(df: DataFrame, exclude: tuple[str, ...] = ()) -> tuple[list[str], list[str]]:
    """Numeric and string feature columns of a frame, ids and ``exclude`` left out."""
    skip = set(ID_COLUMNS) | set(exclude)
    numeric, strings = [], []
    for name, typ in df.dtypes:
        if name in skip or name.startswith("_"):
            continue
        if typ == "string":
            strings.append(name)
        elif typ in ("double", "float", "bigint", "int", "smallint", "tinyint") or typ.startswith("decimal"):
            numeric.append(name)
    return numeric, strings


def _q(name: str) -> str:
    return f"`{name}`"


def _lit(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_prep(train: DataFrame, numeric: list[str], strings: list[str],
               output: str = "features") -> tuple[Pipeline, list[str]]:
    """An unfitted preparation pipeline and the ordered list of model input columns."""
    counts = train.agg(*[F.count(F.when(~F.isnan(F.col(_q(c)).cast("double")), F.col(_q(c)))).alias(c)
                         for c in numeric], F.count(F.lit(1)).alias("_n")).collect()[0]
    n = counts["_n"]
    usable = [c for c in numeric if counts[c] > 0]          # all-NULL columns are dropped
    with_missing = [c for c in usable if counts[c] < n]
    select = ["*"] + [f"CAST({_q(c)} AS DOUBLE) AS {_q('_d_' + c)}" for c in usable]
    select += [f"CAST(({_q(c)} IS NULL OR isnan(CAST({_q(c)} AS DOUBLE))) AS DOUBLE) AS {_q(c + '_isnull')}"
               for c in with_missing]
    dummies, dummy_names = [], []
    for s in strings:
        cats = categories(train, s)
        for k, v in enumerate(cats[1:], start=1):
            # Column names are case-insensitive; categories are not ('Male' vs 'male').
            col = f"_oh_{s}_{k}"
            dummies.append(col)
            dummy_names.append(f"{s}_{v}")
            select.append(f"CAST(coalesce({_q(s)} = {_lit(v)}, false) AS DOUBLE) AS {_q(col)}")
    stages = [SQLTransformer(statement=f"SELECT {', '.join(select)} FROM __THIS__")]
    imputed = [f"_i_{c}" for c in usable]
    if usable:
        stages.append(Imputer(strategy="median", inputCols=[f"_d_{c}" for c in usable], outputCols=imputed,
                              relativeError=0.001))
    inputs = imputed + [f"{c}_isnull" for c in with_missing] + dummies
    stages.append(VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="keep"))
    names = usable + [f"{c}_isnull" for c in with_missing] + dummy_names
    return Pipeline(stages=stages), names


def align_inputs(df: DataFrame, prep: PipelineModel) -> DataFrame:
    """``df`` with every column the fitted preparation reads; a missing one is added as NULL.

    The preparation then fills it like any other missing value. Extra columns are ignored.
    """
    wanted = {}
    for stage in prep.stages:
        if isinstance(stage, ImputerModel):
            wanted |= {c.removeprefix("_d_"): "double" for c in stage.getInputCols()}
    wanted |= {c.removeprefix("_oh_").rsplit("_", 1)[0]: "string"
               for c in prep.stages[-1].getInputCols() if c.startswith("_oh_")}
    missing = {c: F.lit(None).cast(t) for c, t in wanted.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def save_bundle(path: str, models: dict, meta: dict) -> None:
    """Persist fitted pyspark.ml models and a JSON sidecar (feature list, parameters, run id)."""
    from pyspark.sql import SparkSession
    for name, m in models.items():
        m.write().overwrite().save(os.path.join(path, name))
    classes = {name: f"{type(m).__module__}.{type(m).__name__}" for name, m in models.items()}
    js = json.dumps(dict(meta, models=classes), default=str)
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(js,)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "meta"))


def load_meta(path: str) -> dict:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    return json.loads(spark.read.text(os.path.join(path, "meta")).collect()[0][0])


def load_pipeline(path: str, name: str) -> PipelineModel:
    return PipelineModel.load(os.path.join(path, name))


def load_bundle(path: str) -> tuple[dict, dict]:
    """Fitted models (by name) and the JSON sidecar written by ``save_bundle``."""
    import importlib
    meta = load_meta(path)
    models = {}
    for name, qual in meta["models"].items():
        mod, cls = qual.rsplit(".", 1)
        models[name] = getattr(importlib.import_module(mod), cls).load(os.path.join(path, name))
    return models, meta
