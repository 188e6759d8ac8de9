"""Customer segments that an offer affects differently, from one tree with readable conditions.

Half of the customers choose the tree's splits; the effect in each leaf is measured on the others.
"""

from __future__ import annotations

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.models.trees import MISSING, Inputs, LocalBlocks, Trees, binned_blocks, fit_inputs, grow, leaf_column, near_rows
from retention.operators.attach import attach

#: Finding customers that a segment needs in each arm. As many others measure it, give or take chance, so 50 of them are safe.
LEAST_PER_ARM = 120
#: Squared difference of two effects over its variance, from which on a split counts as one.
LEAST_EVIDENCE = 4.0


def _grown(find: DataFrame, inputs: Inputs, depth: int, seed: int) -> Trees:
    if find.isEmpty():
        return Trees.stumps(1, depth)
    blocks = binned_blocks(find, inputs, {"treated": F.col("treatment").cast("bigint"), "outcome": F.col("outcome").cast("bigint")})

    def stats(block: dict, tree: int, node: np.ndarray) -> np.ndarray:
        t, y = block["treated"], block["outcome"]
        return np.stack([t, t * y, 1 - t, (1 - t) * y], axis=1)

    def evidence(left: np.ndarray, total: np.ndarray) -> np.ndarray:
        """By how much the effects on both sides differ, in squared standard errors beyond the least."""
        effect, variance, fits = [], 0.0, True
        for side in (left.astype(float), (total - left).astype(float)):
            n = np.maximum(side[..., ::2], 1)
            mean = side[..., 1::2] / n
            effect.append(mean[..., 0] - mean[..., 1])
            # One half of each outcome is added, so that a mean of 0 or 1 keeps some variance.
            smooth = (side[..., 1::2] + 0.5) / (n + 1)
            variance = variance + (smooth * (1 - smooth) / n).sum(axis=-1)
            fits = fits & (side[..., ::2] >= LEAST_PER_ARM).all(axis=-1)
        return np.where(fits, (effect[0] - effect[1]) ** 2 / variance - LEAST_EVIDENCE, -np.inf)

    def fit(rows: RDD | LocalBlocks) -> Trees:
        trees = Trees.stumps(1, depth)
        grow(rows, trees, len(inputs.names), lambda nodes: stats, 4, evidence, 1.0, seed)
        return trees

    try:
        return near_rows(blocks, fit)
    finally:
        blocks.unpersist()


def conditions(trees: Trees, inputs: Inputs) -> dict[int, str]:
    """What a customer must meet to end in each leaf, in words."""
    threshold, out, open_nodes = trees.thresholds(inputs), {}, [(0, [])]
    while open_nodes:
        node, met = open_nodes.pop()
        feature = trees.feature[0, node]
        if feature < 0:
            out[node] = " and ".join(met) or "everyone"
            continue
        name, cut = inputs.names[feature], threshold[0, node]
        low, high = (f"{name} is missing", f"{name} is known") if cut == MISSING else (f"({name} <= {cut:g} or missing)", f"{name} > {cut:g}")
        open_nodes += [(2 * node + 1, [*met, low]), (2 * node + 2, [*met, high])]
    return out


def response_segments(trial: DataFrame, features: list[str], depth: int = 3, seed: int = 1337) -> tuple[DataFrame, DataFrame]:
    """Every customer with its half and segment, and one row per segment with its conditions.

    Reads ``trial_id``, ``features``, and ``treatment`` and ``outcome``; rows in which one of these two is not 0 or 1
    take no part. A segment's effect is the treated customers' mean outcome minus that of the others, over the
    measuring half alone; it is null while an arm is empty.
    """
    rows = trial.where(F.col("treatment").isin(0, 1) & F.col("outcome").isin(0, 1)).withColumn(
        "half", F.when(F.pmod(F.xxhash64("trial_id", F.lit(seed)), F.lit(2)) == 0, "find").otherwise("measure"))
    find = rows.where(F.col("half") == "find")
    inputs = fit_inputs(find, features, [], "outcome", F.xxhash64("trial_id"))
    trees = _grown(find, inputs, depth, seed)
    said = conditions(trees, inputs)
    number = np.zeros((1, trees.feature.shape[1], 1))
    for i, leaf in enumerate(sorted(said)):
        number[0, leaf] = i + 1
    placed = rows.withColumn("segment", leaf_column(trees, inputs, number, rows)[0].cast("int"))

    measured, arms = F.col("half") == "measure", {}
    for name, arm in (("treated", 1), ("control", 0)):
        own = measured & (F.col("treatment") == arm)
        arms |= {f"n_{name}": F.count_if(own), name: F.avg(F.when(own, F.col("outcome")))}
    spread = lambda name: F.col(name) * (1 - F.col(name)) / F.col(f"n_{name}")
    effects = placed.groupBy("segment").agg(F.count("*").alias("n_customers"), *[c.alias(name) for name, c in arms.items()]).select(
        "segment", "n_customers", "n_treated", "n_control", (F.col("treated") - F.col("control")).alias("effect"),
        F.when(F.col("treated").isNotNull() & F.col("control").isNotNull(), F.sqrt(spread("treated") + spread("control"))).alias("std_error"))
    names = trial.sparkSession.createDataFrame([(i + 1, said[leaf]) for i, leaf in enumerate(sorted(said))], "segment int, conditions string")
    customers = attach(placed.select("trial_id", "half", "segment"), effects.drop("n_customers"), ["segment"])
    return customers, names.join(effects, "segment").orderBy(F.desc_nulls_last("effect"), "segment")
