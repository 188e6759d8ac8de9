"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over byte 5-grams that set toxic examples apart. A bounded sample of
labelled texts is kept in an inverted index whose postings are cut into blocks of examples, each
with its largest weight per term. A text's terms give an upper bound of the cosine for every block;
blocks are opened from the highest bound down until none can hold a nearer example, so the nearest
examples are exact. They vote with their cosine as weight, and the nearest are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.text import byte_chunks, flat_bytes, ranges

GRAM = 5
#: Labelled texts in the index, and terms that describe them, at most.
EXAMPLES, TERMS = 8_000, 4_096
#: A term is kept if toxic examples prefer it by more than this log-likelihood ratio; with about a million
#: different 5-grams in a sample, chance alone seldom reaches it.
LEAST_EVIDENCE = 14.0
BLOCK = 64
NEAREST = 15
#: Weight of the share of toxic examples without any term, beside the neighbours' votes.
PRIOR = 0.5

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32


def grams(data: np.ndarray) -> np.ndarray:
    """The bytes of every 5-gram as one integer (ASCII letters lower-cased)."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    one = _FOLD[data].astype(np.uint32)
    two = (one[:-1] << 8) | one[1:]
    four = (two[:-2].astype(np.uint64) << np.uint64(16)) | two[2:]
    return (four[:-1] << np.uint64(8)) | one[4:]


class Terms:
    """Finds a fixed set of 5-grams in texts."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.sort(codes.astype(np.uint64))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and count of every term that a text has, in this order."""
        data, ends = flat_bytes(texts)
        codes = grams(data)
        at = np.flatnonzero(self.seen[self._slot(codes)])
        term = np.searchsorted(self.codes, codes[at])
        text = np.searchsorted(ends, at, side="right") - 1
        right = (self.codes[np.minimum(term, len(self.codes) - 1)] == codes[at]) & (at + GRAM <= ends[text + 1])
        pairs, counts = np.unique(text[right] * len(self.codes) + term[right], return_counts=True)
        return pairs // len(self.codes), pairs % len(self.codes), counts


@dataclass
class Index:
    terms: Terms | None
    idf: np.ndarray
    ids: np.ndarray  # of the examples
    toxic: np.ndarray
    unmarked: float  # share of toxic among the examples without a term
    starts: np.ndarray = None  # postings of a term in a block: starts[term * blocks + block]
    examples: np.ndarray = None
    weights: np.ndarray = None
    peaks: np.ndarray = None  # largest weight by term and block

    def fill(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray) -> Index:
        blocks = -(-len(self.ids) // BLOCK)
        cell = term * blocks + example // BLOCK
        order = np.argsort(cell, kind="stable")
        self.examples, self.weights = example[order], weight[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.idf) * blocks + 1))
        self.peaks = np.zeros(len(self.idf) * blocks)
        np.maximum.at(self.peaks, cell, weight)
        self.peaks = self.peaks.reshape(-1, blocks)
        return self

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of largest cosine above 0 and their cosines, ties to the earlier example."""
        blocks = self.peaks.shape[1]
        bound = weight @ self.peaks[term]
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        best, cosine, at, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while at < len(order) and (len(best) < k or bound[order[at]] >= cosine[-1] - 1e-12):
            cell = (term[:, None] * blocks + order[None, at:at + step]).ravel()
            counts = self.starts[cell + 1] - self.starts[cell]
            postings = ranges(self.starts[cell], counts)
            own = np.repeat(np.repeat(weight, len(order[at:at + step])), counts)
            found, place = np.unique(self.examples[postings], return_inverse=True)
            best = np.concatenate([best, found])
            cosine = np.concatenate([cosine, np.bincount(place, own * self.weights[postings], len(found))])
            top = np.lexsort((best, -cosine))[:k]
            best, cosine, at, step = best[top], cosine[top], at + step, step * 2
        return best, cosine


def _unit(text: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights divided by the length of their text's vector."""
    return weight / np.sqrt(np.bincount(text, weight ** 2))[text] if len(text) else weight


def build_index(labelled: DataFrame, docs: DataFrame) -> Index:
    """Index of up to ``EXAMPLES`` labelled texts (``doc_id``, ``text``, ``toxic``), drawn by a hash of the id.

    Document frequencies come from every text of ``docs``. Rows without a label or id take no part.
    """
    rows = labelled.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    total = rows.count()
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 40))
    sample = (rows.where(drawn < F.lit(int(min(1.0, EXAMPLES / max(total, 1)) * (1 << 40))))
              .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).repartition(12, "doc_id"))

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch["toxic"]) > 0
            have = [np.unique(grams(np.frombuffer((t or "").encode(), np.uint8))) for t in batch["text"].to_pylist()]
            for some, kind in ((toxic, "toxic"), (~toxic, "clean")):
                codes, counts = np.unique(np.concatenate([have[i] for i in np.flatnonzero(some)] or [np.zeros(0, np.uint64)]),
                                          return_counts=True)
                zero = np.zeros(len(codes), np.int64)
                pair = (counts, zero) if kind == "toxic" else (zero, counts)
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), *map(pa.array, pair)], ["code", "toxic", "clean"])

    n_toxic, n_all = sample.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    n_toxic = n_toxic or 0
    base = (n_toxic + 0.5) / (n_all + 1)
    share = (F.col("toxic") + 0.5) / (F.col("toxic") + F.col("clean") + 1)
    evidence = F.col("toxic") * F.log(share / base) + F.col("clean") * F.log((1 - share) / (1 - base))
    codes = [r["code"] for r in sample.mapInArrow(shares, "code long, toxic long, clean long")
             .groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((share > base) & (evidence >= LEAST_EVIDENCE))
             .orderBy(F.desc(evidence), "code").limit(TERMS).select("code").collect()]
    if not codes:
        return Index(None, np.zeros(0), np.zeros(0, np.int64), np.zeros(0), n_toxic / n_all if n_all else 0.0)
    terms = Terms(np.array(codes, np.int64).view(np.uint64))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have = np.zeros(len(codes), np.int64)
        for batch in batches:
            for part in byte_chunks(batch["text"]):
                have += np.bincount(terms.find(part)[1], minlength=len(codes))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(codes))), pa.array(have)], ["term", "n"])

    have = np.zeros(len(codes))
    for r in docs.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        have[r["term"]] = r["n"]
    idf = np.log((1 + docs.count()) / (1 + have)) + 1

    @F.arrow_udf("struct<term:array<int>,n:array<int>>")
    def described(texts: pa.Array) -> pa.Array:
        text, term, n = terms.find(texts)
        ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, n)]
        return pa.StructArray.from_arrays(lists, ["term", "n"])

    examples = sample.select("doc_id", "toxic", described("text").alias("own")).orderBy("doc_id", "toxic").collect()
    sizes = np.array([len(r["own"]["term"]) for r in examples])
    toxic = np.array([r["toxic"] > 0 for r in examples], float)
    example = np.repeat(np.arange(len(examples)), sizes)
    term = np.array([t for r in examples for t in r["own"]["term"]], np.int64)
    count = np.array([n for r in examples for n in r["own"]["n"]], float)
    index = Index(terms, idf, np.array([r["doc_id"] for r in examples], np.int64), toxic,
                  float((toxic[sizes == 0].sum() + n_toxic / n_all) / ((sizes == 0).sum() + 1)))
    return index.fill(example, term, _unit(example, (1 + np.log(count)) * idf[term]))


def score_toxicity(docs: DataFrame, index: Index) -> DataFrame:
    """Add ``toxicity`` (0 to 1: share of toxic among the nearest examples, by cosine) and ``evidence``
    (ids of the three nearest examples) from every whole text.

    A null or empty text, like any other without a known term, gets the share of toxic texts among
    such examples and no evidence. Without any labels all scores are 0. Other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("struct<score:double,evidence:array<long>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = shared.value
        for batch in batches:
            score, evidence = [], []
            for part in byte_chunks(batch):
                own, why = np.full(len(part), index.unmarked), [[] for _ in range(len(part))]
                if index.terms is not None:
                    text, term, count = index.terms.find(part)
                    weight = _unit(text, (1 + np.log(count)) * index.idf[term])
                    cuts = np.flatnonzero(np.diff(text, prepend=-1, append=len(part)))
                    for a, b in zip(cuts[:-1], cuts[1:]):
                        near, cosine = index.nearest(term[a:b], weight[a:b])
                        own[text[a]] = (cosine @ index.toxic[near] + PRIOR * index.unmarked) / (cosine.sum() + PRIOR)
                        why[text[a]] = index.ids[near[:3]].tolist()
                score.append(own)
                evidence += why
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(score) if score else [], pa.float64()),
                                              pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    return (docs.withColumn("toxicity", scored(F.col("text"))).withColumn("evidence", F.col("toxicity.evidence"))
            .withColumn("toxicity", F.col("toxicity.score")))
