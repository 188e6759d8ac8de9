"""Remove word passages that occur more than once in the corpus, found by difference-cover anchors.

A difference cover modulo a period contains, for every distance, two positions that far apart. So
two equal runs of words, wherever they start, share an offset below the period at which both have a
cover position, and it is enough to hash short anchors at these positions. Where an anchor
occurs elsewhere too, the match is extended: the full windows around it are compared as well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType

from retention.llm.exchange import CHUNK, QUESTION, all_keys, among, chunked, question, repeated, window_hashes

PERIOD = 21
#: Every difference modulo 21 occurs between two of these.
COVER = (0, 1, 4, 14, 16)
CHUNK_BYTES = 8 << 20


class _Words:
    def __init__(self, texts: pa.ChunkedArray, window: int):
        self.texts = [(t or "").encode().split() for t in texts.to_pylist()]
        self.lengths = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        codes, words = pd.factorize(np.array([w for t in self.texts for w in t], dtype=object))
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))[codes]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.window = window
        self.place = np.arange(len(codes)) - np.repeat(self.starts, self.lengths)
        self.left = np.repeat(self.lengths, self.lengths) - self.place  # words from here to the text's end

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all anchors."""
        length = self.window - PERIOD + 1
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= length))
        return at, window_hashes(self.hashes, length)[at] if len(at) else np.zeros(0, np.uint64)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all full windows."""
        at = np.flatnonzero(self.left >= self.window)
        return at, window_hashes(self.hashes, self.window)[at] if len(at) else np.zeros(0, np.uint64)

    def around(self, anchors: np.ndarray) -> np.ndarray:
        """Whether a window that starts at a position has one of the anchors at an offset below the period."""
        marks = np.zeros(len(self.hashes) + PERIOD, np.int64)
        marks[anchors] = 1
        sums = np.concatenate([[0], np.cumsum(marks)])
        return sums[PERIOD:PERIOD + len(self.hashes)] > sums[:len(self.hashes)]

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """Which words lie in a window that starts at one of the positions."""
        edges = np.zeros(len(self.hashes) + 1, np.int64)
        edges[starts] += 1
        np.subtract.at(edges, starts + self.window, 1)
        return np.cumsum(edges)[:-1] > 0


def remove_repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    """Drop every word that lies in a run of ``window`` words which also starts anywhere else.

    Reads ``doc_id`` and ``text``; adds ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by
    one space) to the documents' columns. All copies of a passage go, also within one document; runs are
    judged on the input. Words are taken unchanged. Null and empty texts have no words, and ``kept`` is
    then empty; columns with the results' names are replaced. ``window`` must be at least 21.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    docs = docs.drop("n_words", "n_removed", "kept")
    keyed, shards = chunked(docs, CHUNK_BYTES)
    texts = keyed.select("text", CHUNK)

    def ask_anchors(rows: pa.Table) -> pa.Table:
        return question(rows[CHUNK][0].as_py(), _Words(rows["text"], window).anchors()[1], shards)

    def ask_windows(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Words(rows["text"], window)
        at, anchors = own.anchors()
        starts, windows = own.windows()
        near = own.around(at[among(anchors, all_keys(answers))])[starts]
        return question(rows[CHUNK][0].as_py(), windows[near], shards)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Words(rows["text"], window)
        starts, windows = own.windows()
        gone = own.covered(starts[among(windows, all_keys(answers))])
        removed = np.concatenate([[0], np.cumsum(gone)])
        n_removed = removed[own.starts + own.lengths] - removed[own.starts]
        kept = [b" ".join(words if not n else [w for w, g in zip(words, gone[s:s + len(words)].tolist()) if not g])
                for words, s, n in zip(own.texts, own.starts, n_removed)]
        return (rows.drop_columns([CHUNK]).append_column("n_words", pa.array(own.lengths))
                .append_column("n_removed", pa.array(n_removed)).append_column("kept", pa.array(kept, pa.binary()).cast(pa.string())))

    anchors = repeated(texts.groupBy(CHUNK).applyInArrow(ask_anchors, QUESTION))
    windows = repeated(texts.groupBy(CHUNK).cogroup(anchors.groupBy("chunk")).applyInArrow(ask_windows, QUESTION))
    schema = docs.schema.add("n_words", LongType()).add("n_removed", LongType()).add("kept", StringType())
    return keyed.groupBy(CHUNK).cogroup(windows.groupBy("chunk")).applyInArrow(cut, schema)
