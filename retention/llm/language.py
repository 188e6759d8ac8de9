"""Language identification with a string kernel.

Two texts are as similar as the share of byte n-grams (one to three bytes) that occur in both: the
blended-spectrum presence kernel. A bounded sample of labelled texts gives landmarks; the Nyström
method turns kernel values against them into features, and kernel ridge regression learns each
language against the rest. The landmarks' weights fold into one matrix over n-grams, so a batch of
texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.llm.text import byte_chunks, flat_bytes

#: Labelled texts per language that the classifier is fitted on, at most; half of them are landmarks.
SAMPLE_PER_LANGUAGE = 250
RIDGE = 1e-2
UNDETERMINED = "und"

# Letters without case are 1 to 26, bytes of other scripts and accents follow, the rest is 0.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[ord("a"):ord("z") + 1] = _SYMBOL[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[128:] = 27 + np.arange(128) % 101
GRAMS = (1 << 21) + (1 << 14) + (1 << 7)


def grams(data: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Codes of all n-grams of a byte array, with n."""
    one = _SYMBOL[data]
    two = (one[:-1] << 7) | one[1:]
    yield one + ((1 << 21) + (1 << 14)), 1
    yield two + (1 << 21), 2
    yield (two[:-1] << 7) | one[2:], 3


@dataclass
class Classifier:
    languages: list[str]
    column: np.ndarray  # by n-gram: its row in weights, or the last row for n-grams that no landmark has
    weights: np.ndarray  # n-gram by language
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Regression value of every text for every language (about 1: this language, -1: another)."""
        data, ends = flat_bytes(texts)
        width = len(self.weights)
        present = np.zeros((len(texts), width), np.float32)
        flat, doc = present.reshape(-1), np.repeat(np.arange(len(texts), dtype=np.int64) * width, np.diff(ends))
        for codes, n in grams(data):
            same = slice(None) if n == 1 else doc[n - 1:] == doc[:len(doc) - n + 1]
            flat[(doc[:len(codes)] + self.column[codes])[same]] = 1
        present[:, -1] = 0
        return (present @ self.weights) / np.sqrt(np.maximum(present.sum(1), 1))[:, None] + self.bias


def fit(present: list[np.ndarray], labels: list[str]) -> Classifier:
    """Fit on texts given as sets of n-gram codes."""
    languages = sorted(set(labels))
    landmark = np.zeros(len(labels), bool)
    for language in languages:
        landmark[[i for i, x in enumerate(labels) if x == language][::2]] = True
    codes = np.unique(np.concatenate([p for p, own in zip(present, landmark) if own]))
    column = np.full(GRAMS, len(codes), np.int32)
    column[codes] = np.arange(len(codes))
    rows = np.zeros((len(labels), len(codes) + 1), np.float32)
    for row, p in zip(rows, present):
        row[column[p]] = 1
    rows[:, -1] = 0
    rows /= np.sqrt(np.maximum(rows.sum(1), 1))[:, None]
    marks = rows[landmark]
    kernel, between = (rows @ marks.T).astype(np.float64), (marks @ marks.T).astype(np.float64)
    values, vectors = np.linalg.eigh(between)
    some = values > 1e-6 * values[-1]
    root = vectors[:, some] / np.sqrt(values[some])
    features = np.hstack([kernel @ root, np.ones((len(rows), 1))])
    # Every language weighs the same, however many texts of it the sample has.
    share = np.array([1 / labels.count(x) for x in labels])[:, None]
    target = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ (share * features) + RIDGE * np.eye(features.shape[1]), features.T @ (share * target))
    weights = marks.T.astype(np.float64) @ (root @ solved[:-1])
    return Classifier(languages, column, weights.astype(np.float32), solved[-1])


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Classifier | None:
    """Fit on up to ``per_language`` different texts of every language, drawn by a hash of the text.

    Reads ``text`` and ``lang``; rows without either take no part. Returns None if none is left.
    """
    rows = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("lang", "text", F.xxhash64("text", F.lit(7)).alias("draw")))
    # Copies are drawn or missed together, so only different texts count.
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).collect()}
    if not counts:
        return None
    # Twice the bound as a hash range leaves few rows to rank.
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, 2 * per_language / n)]), F.col("lang"))

    @F.arrow_udf("array<int>")
    def present(texts: pa.Array) -> pa.Array:
        out = [np.unique(np.concatenate([codes for codes, _ in grams(np.frombuffer(t.encode(), np.uint8))]))
               for t in texts.to_pylist()]
        return pa.array(out, pa.list_(pa.int32()))

    first = Window.partitionBy("lang").orderBy("draw")
    sample = (rows.where(F.pmod("draw", F.lit(1 << 30)) < share * (1 << 30)).groupBy("lang", "draw").agg(F.min("text").alias("text"))
              .withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= per_language)
              .select("lang", "draw", present("text").alias("present")).orderBy("lang", "draw").collect())
    return fit([np.array(r["present"]) for r in sample], [r["lang"] for r in sample])


def predict(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) from every whole text.

    A null text, and one without a letter, is ``und`` with score 0, as is every text without a
    classifier. Ties go to the language that sorts first. Other columns stay as they are.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if classifier is None:
        guess = nothing
    else:
        shared = docs.sparkSession.sparkContext.broadcast(classifier)

        @F.arrow_udf("struct<lang:string,score:double>")
        def guessed(texts: pa.Array) -> pa.Array:
            model, best, score = shared.value, [], []
            for part in byte_chunks(texts):
                for at in range(0, len(part), 256):
                    values = model.scores(part.slice(at, 256))
                    top = values.argmax(1)
                    best += [model.languages[i] for i in top]
                    score += np.clip((values[np.arange(len(top)), top].astype(float) + 1) / 2, 0, 1).tolist()
            return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

        guess = F.when(letters, guessed(F.col("text"))).otherwise(nothing)
    return (docs.withColumn("lang_pred", guess).withColumn("lang_score", F.col("lang_pred.score"))
            .withColumn("lang_pred", F.col("lang_pred.lang")))
