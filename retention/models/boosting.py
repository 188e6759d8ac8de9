"""Gradient-boosted trees for a yes/no label or a number, with early stopping, later extension and exact explanations.

Every tree is grown once. Rows keep their sum of leaf values, so more trees extend a model, and a
model is cut back to its best round by leaving trees out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.models.trees import Inputs, LocalBlocks, Trees, binned_blocks, drawn, grow, leaf_column, matrix, near_rows

#: Gradients are added up as whole multiples of 2^-20.
UNIT = 2.0 ** 20
#: Rounds after which stored rows no longer follow from those of the round before but from the last such ones.
REFRESH = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-x))


@dataclass(frozen=True)
class Boosted:
    """Inputs, trees and leaf values; ``weight`` counts the training rows of every node."""
    inputs: Inputs
    start: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    weight: np.ndarray

    def __len__(self) -> int:
        return len(self.feature)

    def first(self, rounds: int) -> "Boosted":
        return replace(self, **{c: getattr(self, c)[:rounds] for c in ("feature", "cut", "value", "weight")})

    def after(self, rounds: int) -> "Boosted":
        return replace(self, **{c: getattr(self, c)[rounds:] for c in ("feature", "cut", "value", "weight")})

    def more(self, feature, cut, value, weight) -> "Boosted":
        own = {"feature": feature, "cut": cut, "value": value, "weight": weight}
        return replace(self, **{c: np.concatenate([getattr(self, c), v]) for c, v in own.items()})

    def add_margin(self, bins: np.ndarray, before: np.ndarray) -> np.ndarray:
        """``before`` with the leaf values of all trees added, one tree after the other."""
        trees, out = Trees(self.feature, self.cut), before.copy()
        for t in range(len(self)):
            out += self.value[t, trees.leaves(t, bins)]
        return out

    def margin(self, df: DataFrame) -> Column:
        """Log odds of every row of ``df``."""
        return self.start + leaf_column(Trees(self.feature, self.cut), self.inputs, self.value[:, :, None], df)[0]

    def probability(self, df: DataFrame) -> Column:
        return 1.0 / (1.0 + F.exp(-self.margin(df)))

    def meta(self) -> dict:
        return {"numeric": self.inputs.numeric, "categories": self.inputs.categories, "edges": self.inputs.edges, "start": self.start,
                **{c: getattr(self, c).tolist() for c in ("feature", "cut", "value", "weight")}}

    @classmethod
    def from_meta(cls, meta: dict) -> "Boosted":
        arrays = [np.array(meta[c], kind) for c, kind in (("feature", np.int32), ("cut", np.int32), ("value", float), ("weight", float))]
        return cls(Inputs(meta["numeric"], meta["categories"], meta["edges"]), meta["start"], *arrays)


def best_round(losses: Sequence[float], patience: int) -> tuple[int, bool]:
    """The round (from 1) to keep, and whether ``patience`` rounds in a row brought no gain after it."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


@dataclass(frozen=True)
class Growth:
    """How trees grow: the share of rows and of features that they see, their depth, leaf size and weight."""
    step_size: float = 0.1
    max_depth: int = 5
    subsampling: float = 1.0
    feature_fraction: float = 1.0
    min_instances: int = 20
    ridge: float = 1.0
    #: For a number the squared error counts instead of the log loss, and the margin is the prediction.
    of_number: bool = False


def boosting_blocks(data: DataFrame, inputs: Inputs, label: str, key: Column, learn: Column) -> RDD:
    """Blocks for a ``Booster``; rows where ``learn`` is false only measure the loss."""
    return binned_blocks(data, inputs, {"key": key, "label": F.col(label).cast("double"), "learn": learn.cast("tinyint")})


class Booster:
    """Grows trees over binned rows, from nothing or from a model's last round on."""

    def __init__(self, blocks: RDD | LocalBlocks, inputs: Inputs, growth: Growth, seed: int, model: Boosted | None = None):
        self.growth, self.seed, self.width = growth, seed, len(inputs.names)
        n, ones, self.held = blocks.map(lambda b: np.array([(b["learn"] == 1).sum(), b["label"][b["learn"] == 1].sum(), (b["learn"] == 0).sum()])) \
            .reduce(np.add)
        if model is None:
            if not n:
                raise ValueError("no training rows")
            empty = np.zeros((0, 2 ** (growth.max_depth + 1) - 1))
            start = ones / n if growth.of_number else math.log((ones + 0.5) / (n - ones + 0.5))
            model = Boosted(inputs, float(start), empty.astype(np.int32), empty.astype(np.int32), empty, empty)
        self.model, start = model, model.start
        self.state = self.anchor = blocks.map(lambda b: b | {"margin": np.full(len(b["label"]), start)})
        self.stored = self.anchored = 0
        self.stale, self.learnt = [], None
        self._store()

    def _store(self) -> None:
        """Keep every row's margin after the latest trees, and apart from it what the next tree reads on every level.

        That is a part of the rows, with their bins and what they add to the sums.
        """
        self._free([*self.stale, *([self.learnt] if self.learnt else [])])
        growth, seed, number = self.growth, self.seed, len(self.model)
        renew = number - self.anchored >= REFRESH
        source, since = (self.anchor, self.anchored) if renew else (self.state, self.stored)
        latest = self.model.after(since)

        def kept(block: dict) -> dict:
            return block | {"margin": latest.add_margin(block["bins"], block["margin"])}

        def learnt(block: dict) -> dict:
            used = np.flatnonzero((block["learn"] == 1) & (drawn(block["key"], seed, number) < growth.subsampling))
            x = block["margin"][used]
            p, curve = (x, np.ones(len(x))) if growth.of_number else (_sigmoid(x), _sigmoid(x) * _sigmoid(-x))
            values = np.stack([np.rint((block["label"][used] - p) * UNIT), np.rint(curve * UNIT), np.ones(len(p))], axis=1)
            # Gradients of a probability are at most 1, so half the bytes hold them.
            return {"bins": block["bins"].T[:, used].T, "sums": values.astype(np.int64 if growth.of_number else np.int32)}

        # The rows before are needed until the first job over the new ones has ended.
        self.stale = [rows for rows in {self.state, self.anchor} if renew or rows is not self.anchor]
        self.state, self.stored = source.map(kept).persist(), number
        self.learnt = self.state.map(learnt).persist()
        if renew:
            self.anchor, self.anchored = self.state, number

    @staticmethod
    def _free(rows) -> None:
        for r in rows:
            r.unpersist()

    def close(self) -> None:
        self._free({*self.stale, self.learnt, self.state, self.anchor})

    def loss(self) -> float | None:
        """Mean loss of the rows that are not learnt from."""
        if not self.held:
            return None
        of_number = self.growth.of_number

        def lost(block: dict) -> float:
            held = block["learn"] == 0
            x, y = block["margin"][held], block["label"][held]
            return ((y - x) ** 2 if of_number else np.logaddexp(0, np.where(y == 1, -x, x))).sum()

        return self.state.map(lost).reduce(lambda a, b: a + b) / self.held

    def grow(self, rounds: int = 1) -> None:
        growth = self.growth

        def gain(left: np.ndarray, total: np.ndarray) -> np.ndarray:
            right = total - left
            score = lambda s: (s[..., 0] / UNIT) ** 2 / (s[..., 1] / UNIT + growth.ridge)
            fits = (left[..., 2] >= growth.min_instances) & (right[..., 2] >= growth.min_instances)
            return np.where(fits, score(left) + score(right) - score(total) - 1e-9, -np.inf)

        for _ in range(rounds):
            trees = Trees.stumps(1, growth.max_depth)
            value, weight = np.zeros(trees.feature.shape), np.zeros(trees.feature.shape)

            def seen(tree: int, node: int, total: np.ndarray) -> None:
                value[tree, node] = growth.step_size * (total[0] / UNIT) / (total[1] / UNIT + growth.ridge)
                weight[tree, node] = total[2]

            grow(self.learnt, trees, self.width, lambda nodes: lambda block, tree, node: block["sums"], 3, gain, growth.feature_fraction,
                 self.seed, len(self.model), seen)
            self.model = self.model.more(trees.feature, trees.cut, value, weight)
            self._store()

    def grow_until_best(self, rounds: int, patience: int) -> Boosted:
        """Grow up to ``rounds`` trees, stop once ``patience`` in a row brought no smaller loss, and keep the best ones.

        The loss is that of the rows not learnt from; without such rows all trees are grown and kept.
        """
        losses, stopped, best = [], False, rounds
        while len(self.model) < rounds and not stopped:
            self.grow()
            losses.append(self.loss())
            if losses[-1] is not None:
                best, stopped = best_round(losses, patience)
        self.close()
        return self.model.first(best)


def fit_boosted(data: DataFrame, inputs: Inputs, label: str, key: Column, growth: Growth, rounds: int, seed: int) -> Boosted:
    """A model of a fixed number of trees that learns from all rows."""
    blocks = boosting_blocks(data, inputs, label, key, F.lit(True))
    try:
        return near_rows(blocks, lambda rows: Booster(rows, inputs, growth, seed).grow_until_best(rounds, rounds))
    finally:
        blocks.unpersist()


# ---------------------------------------------------------------- explanations

def expected_margin(model: Boosted) -> float:
    """The margin when no input is known: every tree's leaves, weighted by their training rows."""
    total = model.start
    for feature, value, weight in zip(model.feature, model.value, model.weight):
        leaves = _leaves(feature)
        total += sum(value[n] * share for n, share in zip(leaves, _shares(weight, leaves)))
    return total


def _leaves(feature: np.ndarray) -> list[int]:
    out, open_nodes = [], [0]
    while open_nodes:
        n = open_nodes.pop()
        if feature[n] < 0:
            out.append(n)
        else:
            open_nodes += [2 * n + 1, 2 * n + 2]
    return out


def _shares(weight: np.ndarray, leaves: list[int]) -> list[float]:
    return [weight[n] / weight[0] if weight[0] else float(n == 0) for n in leaves]


@dataclass(frozen=True)
class _Branch:
    """Some neighbouring leaves of a tree: all splits that lead to them, as inputs and thresholds, and the inputs with their rows of the ways' values."""
    splits: list[tuple[int, float]]
    inputs: list[tuple[int, int]]


def _branches(model: Boosted) -> tuple[list[_Branch], np.ndarray]:
    """Branches of all trees, and by input asked in a branch what each way through its splits adds to that input.

    A way is a number whose bits say at which splits a row goes right. Leaves that share their last two splits share a branch,
    so that a row looks up a few values for them together and not some for every leaf.
    """
    threshold, depth = Trees(model.feature, model.cut).thresholds(model.inputs), Trees(model.feature, model.cut).depth
    by_size: dict[int, list] = {}
    branches, rows = [], 0
    for t, feature in enumerate(model.feature):
        found: dict[int, tuple[dict[int, int], dict[int, int]]] = {}
        for leaf in _leaves(feature):
            top = leaf
            while (top + 1).bit_length() > max(depth - 1, 1):
                top = (top - 1) // 2
            splits, inputs = found.setdefault(top, ({}, {}))
            asked: dict[int, list] = {}
            n = leaf
            while n:
                up = (n - 1) // 2
                bit = 1 << splits.setdefault(up, len(splits))
                asks, right, known = asked.get(feature[up], [0, 0, 1.0])
                asked[feature[up]] = [asks | bit, right | (0 if n % 2 else bit), known * (model.weight[t, n] / model.weight[t, up])]
                n = up
            for f in asked:
                if f not in inputs:
                    inputs[f], rows = rows, rows + 1
            if asked:
                by_size.setdefault(len(asked), []).append((model.value[t, leaf], [(inputs[f], *how) for f, how in sorted(asked.items())]))
        branches += [_Branch([(feature[n], threshold[t, n]) for n in splits], list(inputs.items())) for splits, inputs in found.values() if splits]
    ways = np.arange(2 ** max((len(b.splits) for b in branches), default=0))
    table = np.zeros((rows, len(ways)))
    for size, leaves in by_size.items():
        weights = np.array([math.factorial(k) * math.factorial(size - k - 1) / math.factorial(size) for k in range(size)])
        for at in range(0, len(leaves), 1024):
            some = leaves[at:at + 1024]
            row, asks, right, share = (np.array([[a[i] for a in asked] for _, asked in some])[:, None] for i in range(4))
            value, met = np.array([v for v, _ in some])[:, None], ((ways[:, None] & asks) == right).astype(float)
            for j in range(size):
                # How likely the leaf is reached when k of the other inputs are known, summed over all choices of k.
                chance = np.zeros(met.shape)
                chance[..., 0] = 1
                for i in range(size):
                    if i != j:
                        known = np.zeros_like(chance)
                        known[..., 1:] = chance[..., :-1] * met[..., i, None]
                        chance = chance * share[..., i, None] + known
                np.add.at(table, row[:, 0, j], (chance @ weights) * (met[..., j] - share[..., j]) * value)
    return branches, table


def contributions(model: Boosted, df: DataFrame) -> Column:
    """Shapley values of the margin, one per model input and in the order of its names.

    An input that is not known yet follows the training rows: a split on it goes both ways, by the share of
    rows that went there. Values and ``expected_margin`` add up to the margin.
    """
    (branches, table), width = _branches(model), len(model.inputs.names)

    def explained(x: np.ndarray) -> np.ndarray:
        columns, out = np.ascontiguousarray(x.T), np.zeros((width, len(x)))
        for branch in branches:
            way = np.zeros(len(x), np.uint32)
            for f, threshold in reversed(branch.splits):
                way = (way << 1) | (columns[f] > threshold)
            way = way.astype(np.intp)
            for f, row in branch.inputs:
                out[f] += table[row].take(way)
        return out.T

    @F.arrow_udf("array<double>")
    def contributed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            x = matrix(rows, width)
            found = [explained(x[at:at + 4096]) for at in range(0, len(x), 4096)]
            values = np.concatenate(found) if found else np.zeros((0, width))
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * width, pa.int32()), pa.array(values.ravel()))

    return contributed(model.inputs.column(df))
