"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from retention.llm import periodicity


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every maximal run."""
    found = {}
    for period in range(1, len(words) // periodicity.LEAST_PERIODS + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(periodicity.LEAST_WORDS, periodicity.LEAST_PERIODS * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def stuttering_text(rng: random.Random) -> list[int]:
    words = []
    for _ in range(rng.randint(0, 12)):
        phrase = [rng.randint(0, rng.choice([1, 3, 60])) for _ in range(rng.randint(1, rng.choice([3, 9, 40])))]
        words += (phrase * rng.choice([1, 1, 4, 5, 9]))[:rng.randint(1, 10 * len(phrase))]
    return words


@pytest.mark.parametrize("longest_block", [4, periodicity.LONGEST_BLOCK])
def test_runs_equal_the_plain_search(monkeypatch, longest_block):
    monkeypatch.setattr(periodicity, "LONGEST_BLOCK", longest_block)
    rng = random.Random(7)
    for _ in range(30):
        texts = [stuttering_text(rng) for _ in range(12)]
        lengths = np.array([len(t) for t in texts])
        starts = np.cumsum(lengths) - lengths
        got = periodicity.find_runs(np.array([w for t in texts for w in t], np.int64), lengths)
        want = [(int(s) + start, length, period) for s, t in zip(starts, texts) for start, length, period in plain_runs(t)]
        assert [tuple(r) for r in got.tolist()] == want


def test_transform_is_exact():
    rng = np.random.default_rng(8)
    for size in (1, 8, 512):
        blocks, behind = rng.integers(0, periodicity.PRIME, (3, size)), rng.integers(0, periodicity.PRIME, (3, 2 * size))
        want = [[sum((int(a) - int(b)) ** 2 for a, b in zip(x, y[k:])) % periodicity.PRIME for k in range(size)] for x, y in zip(blocks, behind)]
        assert periodicity.differences(blocks, behind).tolist() == want


def test_collapse(spark, docs, no_docs):
    table = docs.withColumnRenamed("kept", "runs").withColumnRenamed("chunk", "collapsed")
    for r in periodicity.collapse_runs(table).collect():
        words = (r.text or "").encode().split()
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [(x.start, x.length, x.period) for x in r.runs] == runs
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodicity.collapse_runs(no_docs).count() == 0
