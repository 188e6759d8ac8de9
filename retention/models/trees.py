"""Histogram-grown decision trees: rows and sums stay on the executors, the driver sees each node's best split.

Features become bins of at most a byte. Every level of all trees takes a few jobs, each of which adds up
statistics by node, feature and bin and compares the splits of a node where its sums meet. Statistics are whole numbers, so their sums, and with them the trees,
do not depend on how rows are ordered or partitioned. What is added up, and what makes a good split, is the caller's.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: Changes whenever saved models can no longer be read or would be grown differently.
FORMAT = 1
#: Stands for a missing value: below every other one, so that it always goes left.
MISSING = float(np.finfo(np.float64).min)
MOST_BINS = 64
#: Rows whose values set the bins' edges: those with the smallest keys.
EDGE_ROWS = 20_000
#: Categories with a code of their own; rarer ones count as missing.
MOST_CATEGORIES = 255
ROWS_PER_TASK = 250_000
#: Rows that are worth a task of their own once one task no longer holds all of them.
SPREAD_ROWS = 50_000
#: Numbers that one task adds up at a time.
MOST_SUMS = 2_000_000
#: Places among which one pass over the rows tells several features apart, and the rows from which that saves time.
MOST_PLACES, MANY_ROWS = 4096, 60_000
#: Nodes whose sums one task merges and compares.
NODES_PER_TASK = 4


@dataclass(frozen=True)
class Inputs:
    """Which columns a model reads, with the codes of text categories and the edges of each input's bins."""
    numeric: list[str]
    categories: dict[str, list[str]]
    edges: list[list[float]]

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categories]

    def column(self, df: DataFrame) -> Column:
        """All inputs as one array; a column that ``df`` lacks counts as missing."""
        there = set(df.columns)
        value = lambda c: F.col(f"`{c}`").cast("double") if c in there else F.lit(None).cast("double")
        code = lambda c, known: F.nullif(F.array_position(F.array(*map(F.lit, known)), F.col(f"`{c}`").cast("string")), F.lit(0)).cast("double") \
            if c in there and known else F.lit(None).cast("double")
        return F.array(*map(value, self.numeric), *(code(c, known) for c, known in self.categories.items()))


def fit_inputs(train: DataFrame, numeric: Sequence[str], strings: Sequence[str], label: str, key: Column) -> Inputs:
    """Codes and edges from the training rows: categories in order of their mean label, bins of about equal size."""
    categories = {}
    for c in strings:
        top = (train.where(F.col(f"`{c}`").isNotNull()).groupBy(F.col(f"`{c}`").alias("value")).agg(F.count("*").alias("n"), F.avg(label).alias("mean"))
               .orderBy(F.desc("n"), "value").limit(MOST_CATEGORIES).collect())
        categories[c] = [r.value for r in sorted(top, key=lambda r: (r.mean or 0, r.value))]
    inputs = Inputs(list(numeric), categories, [])
    rows = train.select(key.alias("key"), inputs.column(train).alias("x")).orderBy("key", "x").limit(EDGE_ROWS).select("x").toArrow()["x"]
    x = matrix(rows.combine_chunks(), len(inputs.names))
    return Inputs(inputs.numeric, categories, [_edges(x[:, i]) for i in range(x.shape[1])])


def _edges(values: np.ndarray) -> list[float]:
    own = np.sort(values[values != MISSING])
    distinct = np.unique(own)
    if len(distinct) > MOST_BINS - 2:
        distinct = np.unique(own[np.linspace(0, len(own) - 1, MOST_BINS - 1).astype(int)])
    return distinct[:-1].tolist()


def matrix(rows: pa.ListArray, width: int) -> np.ndarray:
    """Rows of equally many numbers, nulls and NaN as the missing value."""
    x = np.array(rows.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(rows), width)
    x[~np.isfinite(x)] = MISSING
    return x


def binned_blocks(df: DataFrame, inputs: Inputs, columns: dict[str, Column]) -> RDD:
    """Persisted blocks of rows: ``bins`` (rows by features) and one array of doubles or whole numbers for each of ``columns``.

    Small tables get one task, as every job over them costs more than their rows. Large ones get a task for every
    core and no more, since every task sends sums of the same size however many rows it has. Blocks are as small as
    Arrow's batches: Spark hands ten megabytes to Python several times faster in many pieces than in one.
    """
    width, edges, names = len(inputs.names), [np.array(e) for e in inputs.edges], list(columns)
    rows = df.select(inputs.column(df).alias("_x"), *[c.alias(name) for name, c in columns.items()])
    rows = rows.repartition(_tasks(df.count(), df.sparkSession.sparkContext.defaultParallelism))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        yield block([] if first is None else [first])
        for batch in batches:
            yield block([batch])

    def block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches, rows_schema)
        x = matrix(table["_x"].combine_chunks(), width)
        bins = np.zeros((width, len(x)), np.uint8)
        for i, e in enumerate(edges):
            bins[i] = np.where(x[:, i] == MISSING, 0, np.searchsorted(e, x[:, i], side="left") + 1)
        return pa.record_batch({"bins": [bins.tobytes()]} | {c: [table[c].to_numpy().tobytes()] for c in names})

    rows_schema = to_arrow_schema(rows.schema)
    kinds = {c: {"bigint": np.int64, "int": np.int32, "tinyint": np.int8}.get(t, np.float64) for c, t in rows.dtypes[1:]}
    blocks = rows.mapInArrow(packed, ", ".join(f"{c} binary" for c in ("bins", *columns)))
    unpack = lambda r: {"bins": np.frombuffer(r["bins"], np.uint8).reshape(width, -1).T} | {c: np.frombuffer(r[c], k) for c, k in kinds.items()}
    return blocks.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def joined(blocks: Iterable[dict]) -> Iterator[dict]:
    """The same rows in as few blocks as fit a task's memory, which take far fewer calls to add up."""
    some, held = [], 0
    for block in blocks:
        if held and held + len(block["bins"]) > ROWS_PER_TASK:
            yield _one(some)
            some, held = [], 0
        some.append(block)
        held += len(block["bins"])
    if some:
        yield _one(some)


def _one(blocks: list[dict]) -> dict:
    return blocks[0] if len(blocks) == 1 else {c: np.concatenate([b[c].T for b in blocks], axis=-1).T for c in blocks[0]}


def _tasks(rows: int, cores: int) -> int:
    least = max(1, -(-rows // ROWS_PER_TASK))
    return 1 if least == 1 else max(-(-least // 4), min(cores, max(least, -(-rows // SPREAD_ROWS))))


class LocalBlocks:
    """Blocks within one task, with the few methods of an RDD that growing trees needs."""

    def __init__(self, blocks: list):
        self.blocks = blocks

    def map(self, f: Callable) -> "LocalBlocks":
        return LocalBlocks([f(b) for b in self.blocks])

    def mapPartitions(self, f: Callable) -> "LocalBlocks":
        return LocalBlocks(list(f(iter(self.blocks))))

    def reduce(self, add: Callable):
        return functools.reduce(add, self.blocks)

    def reduceByKey(self, add: Callable, numPartitions: int) -> "LocalBlocks":
        found = {}
        for key, value in self.blocks:
            found[key] = add(found[key], value) if key in found else value
        return LocalBlocks(list(found.items()))

    def collect(self) -> list:
        return self.blocks

    def getNumPartitions(self) -> int:
        return 1

    def persist(self) -> "LocalBlocks":
        return self

    def unpersist(self) -> "LocalBlocks":
        return self


def near_rows[T](blocks: RDD, fit: Callable[[RDD | LocalBlocks], T]) -> T:
    """``fit(blocks)``. If one task holds all rows, ``fit`` runs there as a whole, which saves it hundreds of small jobs.

    Sums are exact either way, so both give the same trees.
    """
    if blocks.getNumPartitions() > 1:
        return fit(blocks)
    return blocks.mapPartitions(lambda rows: [fit(LocalBlocks(list(joined(rows))))]).collect()[0]


def drawn(keys: np.ndarray, seed: int, number: int) -> np.ndarray:
    """A uniform number for every key, another one for each ``number``; the same wherever the row lies."""
    x = keys.view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + (number + 1) * 0xD1B54A32D192ED03) % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) / 2 ** 53


@dataclass
class Trees:
    """Trees as arrays of (tree, node): node i's children are 2i + 1 (bins up to ``cut``) and 2i + 2; leaves have feature -1."""
    feature: np.ndarray
    cut: np.ndarray

    @classmethod
    def stumps(cls, count: int, depth: int) -> "Trees":
        shape = (count, 2 ** (depth + 1) - 1)
        return cls(np.full(shape, -1, np.int32), np.zeros(shape, np.int32))

    @property
    def depth(self) -> int:
        return self.feature.shape[1].bit_length() - 1

    def leaves(self, tree: int, bins: np.ndarray) -> np.ndarray:
        """The node in which every row ends."""
        node, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        for _ in range(self.depth):
            feature = self.feature[tree, node]
            if (feature < 0).all():
                break
            right = bins[rows, feature] > self.cut[tree, node]
            node = np.where(feature >= 0, 2 * node + 1 + right, node)
        return node

    def thresholds(self, inputs: Inputs) -> np.ndarray:
        """Largest value that goes left, for every node."""
        out = np.full(self.feature.shape, np.nan)
        for t, n in zip(*np.nonzero(self.feature >= 0)):
            cut = self.cut[t, n]
            out[t, n] = inputs.edges[self.feature[t, n]][cut - 1] if cut else MISSING
        return out


#: Whole numbers for every row of a block, given the tree and the node in which each row ends.
Stats = Callable[[dict, int, np.ndarray], np.ndarray]


def _together(sizes: Sequence[int], most: int) -> list[list[int]]:
    """Features, by their number, in groups whose bins can be combined in at most ``most`` ways; few bins come first."""
    groups, ways = [], most + 1
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i]):
        if ways * sizes[i] > most:
            groups.append([])
            ways = 1
        groups[-1].append(i)
        ways *= sizes[i]
    return groups


def _bin_sums(values: np.ndarray, node: np.ndarray, nodes: int, columns: list[np.ndarray], length: int) -> np.ndarray:
    """Sums of every column of ``values`` by node, feature and bin; ``columns`` holds the rows' bins of every feature.

    Columns of ``values`` share a number while their sums fit side by side into the 53 bits that doubles add up exactly.
    Features share a pass over many rows while their bins have fewer combinations than a node has rows.
    """
    shared = []
    for s, size in enumerate(int(total).bit_length() for total in np.abs(values).sum(axis=0)):
        own = values[:, s].astype(np.float64)
        if shared and shared[-1][2] + size < 53 and own.min(initial=0) >= 0:
            before, stats, bits = shared[-1]
            shared[-1] = before * 2.0 ** size + own, [*stats, (s, size)], bits + size
        else:
            shared.append((own, [(s, size)], size))
    out = np.zeros((nodes, len(columns), length, values.shape[1]), np.int64)
    if len(node) < MANY_ROWS:
        sizes, groups = [length] * len(columns), [[i] for i in range(len(columns))]
    else:
        sizes = [int(c.max()) + 1 for c in columns]
        groups = _together(sizes, min(MOST_PLACES, len(node) // nodes))
    for group in groups:
        place, shape = node, [nodes]
        for i in group:
            place = place * sizes[i] + columns[i]
            shape.append(sizes[i])
        for weights, stats, _ in shared:
            found = np.bincount(place, weights, math.prod(shape)).reshape(shape)
            for axis, i in enumerate(group, 1):
                others = tuple(a for a in range(1, len(shape)) if a != axis)
                sums = (found.sum(axis=others) if others else found).astype(np.int64)
                for s, size in stats[:0:-1]:
                    out[:, i, :sizes[i], s] = sums & ((1 << size) - 1)
                    sums >>= size
                out[:, i, :sizes[i], stats[0][0]] = sums
    return out


def _sums_by_node(blocks: RDD | LocalBlocks, trees: Trees, nodes: list[tuple[int, int]], stats: Stats, width: int, features: Sequence[int],
                  bins: int) -> Iterator[tuple[list[tuple[int, int]], RDD | LocalBlocks]]:
    """Some (tree, node) at a time, with pairs of a node's number among them and its sums by feature, bin and statistic."""
    step = max(1, MOST_SUMS // (len(features) * bins * width))
    for at in range(0, len(nodes), step):
        some = nodes[at:at + step]

        def summed(rows: Iterator[dict], some=some) -> Iterator[tuple[int, np.ndarray]]:
            out = np.zeros((len(some), len(features), bins, width), np.int64)
            for block in joined(rows):
                for tree in sorted({t for t, _ in some}):
                    node = trees.leaves(tree, block["bins"])
                    place = np.full(trees.feature.shape[1], -1)
                    own = [i for i, (t, _) in enumerate(some) if t == tree]
                    place[[some[i][1] for i in own]] = np.arange(len(own))
                    local = place[node]
                    values = stats(block, tree, node)
                    here = np.flatnonzero((local >= 0) & values.any(axis=1))
                    out[own] += _bin_sums(values[here], local[here], len(own), [block["bins"][:, f][here] for f in features], bins)
            yield from enumerate(out)

        yield some, blocks.mapPartitions(summed).reduceByKey(np.add, numPartitions=min(-(-len(some) // NODES_PER_TASK), blocks.getNumPartitions()))


def node_sums(blocks: RDD | LocalBlocks, trees: Trees, nodes: list[tuple[int, int]], stats: Stats, width: int, features: Sequence[int],
              bins: int = MOST_BINS) -> Iterator[tuple[list[tuple[int, int]], np.ndarray]]:
    """Sums of the ``width`` statistics by node, feature and bin, for some (tree, node) at a time."""
    for some, sums in _sums_by_node(blocks, trees, nodes, stats, width, features, bins):
        found = dict(sums.collect())
        yield some, np.stack([found[i] for i in range(len(some))])


def grow(blocks: RDD | LocalBlocks, trees: Trees, features: int, stats_of: Callable[[list[tuple[int, int]]], Stats], width: int,
         gain: Callable[[np.ndarray, np.ndarray], np.ndarray], fraction: float, seed: int, first: int = 0,
         seen: Callable[[int, int, np.ndarray], None] = lambda *_: None) -> None:
    """Split the trees level by level where ``gain(left, all)`` is highest and above zero, ties to the lower feature and bin.

    A node tries a share ``fraction`` of the features, drawn by ``seed``, tree (counted from ``first``) and node.
    ``stats_of`` gives the statistics of a level's nodes; ``seen`` gets every node's sums.
    """
    nodes = [(t, 0) for t in range(len(trees.feature))]
    for _ in range(trees.depth):
        splits = []
        for some, by_node in _sums_by_node(blocks, trees, nodes, stats_of(nodes), width, range(features), MOST_BINS) if nodes else ():

            def best(found: tuple[int, np.ndarray], some=some) -> tuple:
                i, sums = found
                total, left = sums[0].sum(axis=0), np.cumsum(sums, axis=1)[:, :-1]
                gains = gain(left, np.broadcast_to(total, left.shape))
                tried = np.random.default_rng((seed, first + some[i][0], some[i][1])).permutation(features)[:max(1, round(fraction * features))]
                own = np.full(gains.shape, -np.inf)
                own[tried] = gains[tried]
                f, cut = divmod(int(np.argmax(own)), own.shape[1])
                return i, f, cut, own[f, cut] > 0, total, left[f, cut]

            for i, f, cut, better, total, left in sorted(by_node.map(best).collect(), key=lambda found: found[0]):
                t, n = some[i]
                seen(t, n, total)
                if better:
                    splits.append((t, n, f, cut))
                    seen(t, 2 * n + 1, left)
                    seen(t, 2 * n + 2, total - left)
        for t, n, f, cut in splits:
            trees.feature[t, n], trees.cut[t, n] = f, cut
        nodes = [(t, child) for t, n, _, _ in splits for child in (2 * n + 1, 2 * n + 2)]


def leaf_column(trees: Trees, inputs: Inputs, values: np.ndarray, df: DataFrame) -> Column:
    """For every row of ``df`` the sum over all trees of its leaf's values (``values``: by tree, node and position)."""
    width, feature, threshold, depth = len(inputs.names), trees.feature, trees.thresholds(inputs), trees.depth

    @F.arrow_udf("array<double>")
    def summed(rows: pa.Array) -> pa.Array:
        x, at = matrix(rows, width), np.arange(len(rows))
        out = np.zeros((len(rows), values.shape[2]))
        for t in range(len(feature)):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                f = feature[t, node]
                node = np.where(f >= 0, 2 * node + 1 + (x[at, f] > threshold[t, node]), node)
            out += values[t, node]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * out.shape[1], pa.int32()), pa.array(out.ravel()))

    return summed(inputs.column(df))
