"""Find word sequences that repeat back to back, and keep one period of each.

Scraped and generated texts get stuck: a phrase, a table row or a whole section follows itself many times.
Blocks of doubling lengths are compared with the words behind them by convolution: the squared differences
at all distances from one to two block lengths come from a number-theoretic transform, in exact integers.
A distance without a difference is a seed, which is extended word by word to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.text import byte_chunks

#: A run holds its period at least this often, and at least this many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6

#: A prime 7 * 2^20 + 1 with primitive root 3: sums of 64 products of residues stay exact in doubles.
PRIME, ROOT = 7 * 2 ** 20 + 1, 3
RADIX = 32
LONGEST_BLOCK = 2 ** 19
#: Numbers transformed at once.
BATCH = 1 << 16

RESULT = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _residues(x: np.ndarray) -> np.ndarray:
    return x - PRIME * np.floor(x * (1.0 / PRIME))


@cache
def _powers(size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """The matrix of w^(row * column), where w is a root of unity of order ``size``."""
    w = pow(ROOT, (PRIME - 1) // size, PRIME)
    w = pow(w, PRIME - 2, PRIME) if inverse else w
    line = np.ones(size, np.int64)
    for i in range(1, size):
        line[i] = line[i - 1] * w % PRIME
    return line[np.outer(np.arange(rows), np.arange(columns)) % size].astype(np.float64)


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row (a power of two long), without the inverse's division."""
    size = x.shape[-1]
    if size <= RADIX:
        return _residues(x @ _powers(size, size, size, inverse))
    rest = size // RADIX
    part = _residues(_powers(RADIX, RADIX, RADIX, inverse) @ x.reshape(-1, RADIX, rest))
    part = _residues(part * _powers(size, RADIX, rest, inverse))
    return transform(part.reshape(-1, rest), inverse).reshape(-1, RADIX, rest).swapaxes(1, 2).reshape(x.shape)


def differences(blocks: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo the prime, of every block and each place of the words behind it.

    ``behind`` has twice a block's length; the result has one column per place in its first half.
    """
    size = blocks.shape[1]
    turned = np.zeros((len(blocks), 2 * size))
    turned[:, :size] = blocks[:, ::-1]
    product = transform(_residues(transform(turned) * transform(behind.astype(np.float64))), inverse=True)
    both = product[:, size - 1:2 * size - 1].astype(np.int64) % PRIME * (2 * pow(2 * size, PRIME - 2, PRIME) % PRIME)
    squares = np.zeros((len(blocks), 2 * size + 1), np.int64)
    np.cumsum(behind * behind % PRIME, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    return (own + squares[:, size:2 * size] - squares[:, :size] - both) % PRIME


def _seeds(words: np.ndarray, first: np.ndarray, size: int, ahead: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances at which two blocks in a row recur; distances are ``ahead`` and up to a block more."""
    own, places = np.arange(size), np.arange(2 * size)
    step = max(2, BATCH // (2 * size))
    for at in range(0, len(first), step - 1):
        starts = first[at:at + step]
        behind = starts[:, None] + ahead + places
        window = np.where(behind < len(words), words[np.minimum(behind, len(words) - 1)], 0)
        same = differences(words[starts[:, None] + own] % PRIME, window % PRIME) == 0
        block, distance = np.nonzero(same[:-1] & same[1:] & (np.diff(starts) == size)[:, None])
        yield starts[block], distance + ahead


def _reach(words: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words all recur ``distance`` words later; empty if that one doesn't."""
    end, size = at, 64
    while end < len(words) - distance:
        other = words[end + distance:end + distance + size]
        differs = np.flatnonzero(words[end:end + len(other)] != other)
        if len(differs):
            end += int(differs[0])
            break
        end, size = end + len(other), 2 * size
    start, size = at, 64
    while start > 0 and end > at:
        low = max(0, start - size)
        differs = np.flatnonzero(words[low:start] != words[low + distance:start + distance])
        if len(differs):
            start = low + int(differs[-1]) + 1
            break
        start, size = low, 2 * size
    return start, end


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Maximal runs in texts of the given lengths, from numbered words: rows of start, length and smallest period.

    A run lies in one text, and starts count from the first text's first word.
    """
    # A number of its own behind every text keeps runs from crossing.
    texts = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(words)) + texts
    ends = np.cumsum(lengths) + np.arange(len(lengths))
    line = np.zeros(len(words) + len(lengths), np.int64)
    line[place] = words
    line[ends] = len(words) + np.arange(len(lengths))
    runs = np.zeros((0, 3), np.int64)
    scale = 1
    while len(lengths) and LEAST_PERIODS * scale <= lengths.max():
        size = min(scale, LONGEST_BLOCK)
        # Blocks that lie in a text long enough for this scale, with room for a recurrence behind them.
        first = np.arange(0, len(line) - size + 1, size)
        text = np.minimum(np.searchsorted(ends, first), len(ends) - 1)
        fits = (first >= ends[text] - lengths[text]) & (first + size + scale <= ends[text]) & (lengths[text] >= LEAST_PERIODS * scale)
        known = runs[np.argsort(runs[:, 0], kind="stable")]
        furthest = np.maximum.accumulate(known[:, 0] + known[:, 1]) if len(known) else np.zeros(0, np.int64)
        found = []
        for ahead in range(scale, 2 * scale, size):
            for at, distance in _seeds(line, first[fits], size, ahead):
                # Inside a run of a shorter period there is nothing new.
                if len(known):
                    before = np.searchsorted(known[:, 0], at, side="right") - 1
                    new = (before < 0) | (furthest[np.maximum(before, 0)] < at + 2 * size + distance)
                    at, distance = at[new], distance[new]
                order = np.lexsort((at, distance))
                last, end = 0, 0
                for a, d in zip(at[order].tolist(), distance[order].tolist()):
                    if d != last or a >= end:
                        start, end = _reach(line, a, d)
                        last = d
                        if end - start + d >= max(LEAST_WORDS, LEAST_PERIODS * d):
                            found.append((start, end - start + d, d))
        if found:
            runs = np.concatenate([runs, np.array(sorted(set(found)), np.int64)])
        scale *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, 0] -= np.searchsorted(ends, runs[:, 0])
    return runs


def _collapse(texts: pa.Array) -> pa.Array:
    split = [(t or "").encode().split() for t in texts.to_pylist()]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    codes = pd.factorize(np.array([w for t in split for w in t], dtype=object))[0].astype(np.int64)
    runs = find_runs(codes, lengths)
    starts = np.cumsum(lengths) - lengths
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(edges, runs[:, 0] + runs[:, 1], 1)
    gone = np.cumsum(edges)[:-1] > 0
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    touched = set(text.tolist())
    kept = [b" ".join([w for w, g in zip(words, gone[s:s + len(words)].tolist()) if not g] if i in touched else words)
            for i, (words, s) in enumerate(zip(split, starts.tolist()))]
    rows = pa.StructArray.from_arrays([pa.array(runs[:, 0] - starts[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(_RUN))
    ends = pa.array(np.searchsorted(text, np.arange(len(split) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, rows), pa.array(kept, pa.binary()).cast(pa.string())],
                                      names=["runs", "collapsed"])


def collapse_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (every periodic run of a text) and ``collapsed`` (its words with one period of each run).

    A run is a stretch of consecutive words, at least six, that holds its smallest period four times or more and
    that no neighbouring word extends. ``start`` counts words from 0; runs are sorted by start, then period.
    A word is dropped if it lies in a run behind that run's first period; the others are joined by one space.
    Null and empty texts have no runs and collapse to an empty text. Rows are independent of each other, so
    repeated rows and an empty table need no special care; columns with the results' names are replaced.
    """
    @F.arrow_udf(RESULT)
    def collapsed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [_collapse(part) for part in byte_chunks(batch)]
            yield pa.concat_arrays(parts) if parts else _collapse(batch)

    found = "_runs_and_rest"
    return (df.withColumn(found, collapsed(F.col(text)))
            .withColumns({"runs": F.col(found)["runs"], "collapsed": F.col(found)["collapsed"]}).drop(found))
