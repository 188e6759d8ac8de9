"""Find licenses in texts by ordered signature rules.

A text is reduced to lower-case words. Strings that a rule cannot match without are looked up first, so
most texts meet no pattern at all. The others run the remaining rules in order of priority; what lies
within a more important rule's match is the same statement and is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm import license_rules

#: Lower-case letters, digits and all bytes beyond ASCII stay; capitals become small, anything else a space.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

_PLACE = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
RESULT = ("struct<n_words:bigint,licenses:array<struct<label:string,start:bigint,end:bigint>>,"
          "phrases:array<struct<label:string,start:bigint,end:bigint>>,certainty:double>")


def _pattern(words: str) -> re.Pattern:
    return re.compile(rb"(?<!\S)(?:" + words.encode() + rb")(?!\S)")


class Scanner:
    """The rules, compiled, with each needed string held once."""

    def __init__(self):
        self.rules = [(label, need.encode(), _pattern(words), sure) for label, need, words, sure in license_rules.rules()]
        self.phrases = [(label, phrase.encode(), _pattern(phrase)) for phrase, label in license_rules.PHRASES.items()]
        self.needed = dict.fromkeys([need for _, need, _, _ in self.rules])

    def scan(self, text: str | None) -> tuple[int, list, list, float]:
        """Number of words, licenses and phrases with their first word and the one behind, and the certainty."""
        words = (text or "").encode().translate(_WORDS).split()
        line = b" ".join(words)
        there = {need for need in self.needed if need in line}
        phrases = [(label, p) for label, phrase, p in self.phrases if phrase in line]
        if not there and not phrases:
            return len(words), [], [], 0.0
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)

        def places(pattern: re.Pattern) -> np.ndarray:
            spans = np.array([m.span() for m in pattern.finditer(line)], np.int64).reshape(-1, 2)
            return np.searchsorted(spaces, spans, side="left") + [0, 1]

        kept, found, doubt = np.zeros((0, 2), np.int64), [], 1.0
        for label, need, pattern, sure in self.rules:
            if need not in there or not len(spans := places(pattern)):
                continue
            if len(kept):
                before = np.searchsorted(kept[:, 0], spans[:, 0], side="right") - 1
                spans = spans[(before < 0) | (np.maximum.accumulate(kept[:, 1])[np.maximum(before, 0)] < spans[:, 1])]
            if len(spans):
                found += [(label, *span) for span in spans.tolist()]
                doubt *= 1 - sure
                kept = np.concatenate([kept, spans])
                kept = kept[np.argsort(kept[:, 0], kind="stable")]
        named = [(label, *span) for label, pattern in phrases for span in places(pattern).tolist()]
        return len(words), sorted(found, key=lambda x: x[1:]), sorted(named, key=lambda x: x[1:]), 1 - doubt


def _places(found: list[list[tuple]]) -> pa.Array:
    return pa.array([[dict(zip(("label", "start", "end"), place)) for place in text] for text in found], pa.list_(_PLACE))


def find_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the licenses that a text states, quotes or names.

    ``licenses`` and ``phrases`` hold a label, the first word's number (from 0) and that of the word behind, in
    the text's order. ``licenses`` come from the ordered rules, without matches inside a more important one;
    ``phrases`` are all places of a few plain names. ``n_words`` counts words: runs of ASCII letters, digits and
    any characters beyond ASCII. ``certainty`` (0 to 1) grows with every rule that matched. Null and empty texts
    have no words, no licenses and certainty 0. Rows are independent of each other; columns with the results'
    names are replaced.
    """
    @F.arrow_udf(RESULT)
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner()
        for batch in texts:
            rows = [scanner.scan(t.as_py()) for t in batch]
            n, licenses, phrases, sure = zip(*rows) if rows else ([], [], [], [])
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), _places(licenses), _places(phrases), pa.array(sure, pa.float64())],
                names=["n_words", "licenses", "phrases", "certainty"])

    own = "_licenses_found"
    return (df.withColumn(own, found(F.col(text)))
            .withColumns({c: F.col(own)[c] for c in ("n_words", "licenses", "phrases", "certainty")}).drop(own))
