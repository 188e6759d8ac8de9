"""License rules against texts made from their own patterns, and places of plain names against a plain search."""

from __future__ import annotations

import re
from re import _constants as codes
from re import _parser

import pytest

from retention.llm import license_rules, licenses


def example(parsed, most: bool) -> str:
    """A text that the parsed pattern matches, with or without its optional parts."""
    out = ""
    for op, arg in parsed:
        if op == codes.LITERAL:
            out += chr(arg)
        elif op == codes.IN:
            (kind, first), *_ = arg
            out += "word" if kind == codes.CATEGORY else chr(first if kind == codes.LITERAL else first[0])
        elif op == codes.BRANCH:
            out += example(arg[1][-1 if most else 0], most)
        elif op == codes.SUBPATTERN:
            out += example(arg[-1], most)
        elif op == codes.MAX_REPEAT:
            low, high, part = arg
            out += example(part, most) * (min(high, low + 1) if most else low)
        else:
            raise ValueError(f"no example for {op}")
    return out


@pytest.mark.parametrize("most", [False, True])
def test_every_rule_matches_and_needs_its_string(most):
    for label, need, pattern, sure in license_rules.rules():
        text = example(_parser.parse(pattern.replace(r"\S+", "word")), most)
        assert need in text and re.fullmatch(pattern, text) and 0 < sure < 1, (label, text)
        assert licenses.Scanner().rules and licenses._pattern(pattern).search(text.encode())


def test_more_important_matches_hide_what_lies_within():
    scan = lambda text: [(label, start, end) for label, start, end in licenses.Scanner().scan(text)[1]]
    assert scan("GNU Lesser General Public License v2.1, or the GNU General Public License") == [("lgpl-2.1", 0, 7), ("gpl", 10, 13)]
    assert scan("// SPDX-License-Identifier: Apache-2.0") == [("apache-2.0", 0, 6)]
    assert scan("CC BY-SA 4.0; CC BY 4.0") == [("cc-by-sa", 0, 5), ("cc-by", 5, 9)]
    assert scan("it commits the omit licensee") == []


def test_places_and_counts(spark, docs, no_docs):
    texts = [(1, "The MIT License.\n\nmit--license; MIT licenses; submit license"), (2, None), (3, ""), (4, "né CC BY cc\tby 7"),
             (5, "GNU general public license " * 3_000), (5, "cc by"), (5, "cc by")]
    table = spark.createDataFrame(texts, "n_words int, text string")
    got = sorted(licenses.find_licenses(table).collect(), key=lambda r: (r.text or "", r.n_words))
    for r in got:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        want = sorted((i, i + len(p.split()), label) for p, label in license_rules.PHRASES.items()
                      for i in range(len(words)) if words[i:i + len(p.split())] == p.split())
        assert r.n_words == len(words) and [(p.start, p.end, p.label) for p in r.phrases] == want
        assert 0 <= r.certainty <= 1 and bool(r.certainty) == bool(r.licenses)
    assert len(got) == len(texts) and licenses.find_licenses(no_docs).count() == 0
