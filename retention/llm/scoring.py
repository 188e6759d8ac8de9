"""Language-model scores of whole texts, from a word n-gram trie over the corpus.

Documents are dealt into chunks of some megabytes. A chunk sends every distinct word, pair and triple
of words once, with its counts, to the shard that keeps it; a triple is kept below its first two words. A shard adds the counts up, builds its part of
the trie, looks up all that it was asked for, and answers each chunk in the order of its question. So a
frequent word, pair or triple never gathers more entries than there are chunks, and no machine holds the model.
What is sent is kept short: words that are frequent in some of the texts go as two bytes, small counts as one.

A word's probability mixes its share after the two words before it with its probability after one word, and
that in turn mixes its share after this word with its share in all texts. Contexts that were never learnt are
left out. Absolute discounting frees a part of the last share for one class of unknown words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.exchange import CHUNK, chunked
from retention.llm.storage import settle
from retention.llm.trie import STEP, WORD_BITS, EliasFano, Successors

CHUNK_BYTES, SHARD_BYTES = 10 << 20, 12 << 20
DISCOUNT = 0.75
#: Weight of a word's share after one or two words; the rest is for its probability after one word less.
CONTEXT_WEIGHT = 0.2
#: A word's successors are spread over this many shards, or over the number of shards divided by it if that is more.
SPREAD = 8
#: Ends every text, and is the context of its first word; it cannot be part of a word.
END = b"\n"

#: Words that have a two-byte code; 0 stands for all others.
MOST_CODES = 2 ** 16 - 1

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of tokens of every text, every token as a number, and the hash that each number stands for."""
    found = [(t or "").encode().lower().split() + [END] for t in texts.to_pylist()]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    codes, words = pd.factorize(np.array([w for f in found for w in f], dtype=object))
    return lengths, codes, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) >> np.uint64(2)


def _after(hashes: np.ndarray) -> np.ndarray:
    """The part of a word's hash that tells it from others after the same word."""
    return (hashes & ((1 << WORD_BITS) - 1)).astype(np.uint32).view(np.int32)


def _frequent(texts: pa.Table) -> pa.Table:
    _, codes, hashes = _tokens(texts["text"])
    most = np.argsort(-np.bincount(codes, minlength=len(hashes)), kind="stable")[:MOST_CODES]
    return pa.table({"words": pa.array([np.sort(hashes[most].astype(np.int64))], pa.list_(pa.int64()))})


class _Chunk:
    """Distinct words, pairs and triples of some texts, in an order that does not depend on that of the texts."""

    def __init__(self, texts: pa.ChunkedArray, shards: int):
        self.lengths, codes, hashes = _tokens(texts)
        order = np.argsort(hashes)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.words, self.tokens = hashes[order].astype(np.int64), rank[codes]
        before = np.empty_like(self.tokens)
        before[1:] = self.tokens[:-1]
        ends = np.cumsum(self.lengths)
        starts = np.concatenate([[0], ends[:-1]])
        before[starts] = self.tokens[ends - 1]
        self.pairs, self.pair = np.unique((before << 32) | self.tokens, return_inverse=True)
        # A text's first word has one word before it only, the end.
        self.inner = np.ones(len(self.tokens), bool)
        self.inner[starts] = False
        inner = np.flatnonzero(self.inner)
        self.triples, self.triple = np.unique((self.pair[inner - 1] << 32) | self.tokens[inner], return_inverse=True)
        deal = lambda x: ((x.astype(np.uint64) * _ODD) >> np.uint64(33)).astype(np.int64) % shards
        first, second = self.words[self.pairs >> 32], self.words[self.pairs & 0xFFFFFFFF]
        pair_shard = deal(first + second % max(SPREAD, shards // SPREAD))
        # Places of every shard's words, pairs and triples, found by sorting once.
        self.places = []
        for shard in (deal(self.words), pair_shard, pair_shard[self.triples >> 32]):
            order = np.argsort(shard, kind="stable")
            self.places.append(np.split(order, np.searchsorted(shard[order], np.arange(1, shards))))

    def counts(self, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        some = np.repeat(learnt, self.lengths)
        return (np.bincount(self.tokens[some], minlength=len(self.words)), np.bincount(self.pair[some], minlength=len(self.pairs)),
                np.bincount(self.triple[some[self.inner]], minlength=len(self.triples)))

    def codes(self, frequent: np.ndarray) -> np.ndarray:
        """Every word's place among the frequent ones, from 1, or 0."""
        place = np.searchsorted(frequent, self.words)
        known = place < np.searchsorted(frequent, self.words, side="right")
        return np.where(known, place + 1, 0).astype(np.uint16).view(np.int16)

    def question(self, shard: int, codes: np.ndarray) -> dict[str, np.ndarray]:
        """The pairs' contexts, how many pairs each has, and the words after it; how many triples each pair has, and
        the words after it. Words with code 0 stand in a column of their own."""
        _, pair, triple = (places[shard] for places in self.places)
        contexts, followed = np.unique(self.pairs[pair] >> 32, return_counts=True)
        thirds = np.diff(np.searchsorted(self.triples[triple] >> 32, np.append(pair, len(self.pairs))))
        out = {"followed": followed, "thirds": thirds}
        for name, word, sent in (("contexts", contexts, lambda words: words), ("pairs", self.pairs[pair] & 0xFFFFFFFF, _after),
                                 ("triples", self.triples[triple] & 0xFFFFFFFF, _after)):
            out |= {name: codes[word], f"{name}_full": sent(self.words[word[codes[word] == 0]])}
        return out


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and each list's length."""
    lists = column.combine_chunks()
    return np.asarray(lists.flatten()), np.asarray(lists.value_lengths()).astype(np.int64)


#: Columns of small counts: a byte each, and those that reach its limit once more in a column of their own.
_COUNTS = ("word_counts", "followed", "pair_counts", "thirds", "triple_counts")
_FULL = 127


def _short(name: str, counts: np.ndarray) -> dict[str, np.ndarray]:
    return {name: np.minimum(counts, _FULL).astype(np.int8), f"{name}_full": counts[counts >= _FULL]}


def _long(asked: pa.Table, name: str) -> np.ndarray:
    counts = _flat(asked[name])[0].astype(np.int64)
    counts[counts == _FULL] = _flat(asked[f"{name}_full"])[0]
    return counts


def _lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values, kind))


def _words(asked: pa.Table, name: str, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that were sent as codes or in full, and how many each chunk has."""
    codes, lengths = _flat(asked[name])
    words = np.append(0, frequent)[codes.view(np.uint16)]
    words[codes == 0] = _flat(asked[f"{name}_full"])[0]
    return words, lengths


#: Stored logarithms + 1 of small counts, which go back as the counts, and the small count of every stored logarithm.
_SMALL = np.append(np.append(0, np.round(np.log10(np.arange(1, _FULL)) / STEP) + 1), 0).astype(np.int64)
_COUNT_OF = np.full(2 ** 15, _FULL, np.int8)
_COUNT_OF[_SMALL[:_FULL]] = np.arange(_FULL)


def _short_lists(name: str, short: np.ndarray, values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> dict[str, pa.ListArray]:
    """Lists of bytes, and of the values for which a byte is too short."""
    full = np.flatnonzero(short == _FULL)
    ends = np.searchsorted(full, np.append(0, np.cumsum(lengths)))
    return {name: _lists(short, lengths, pa.int8()), f"{name}_full": _lists(values[full], np.diff(ends), kind)}


def _whole(short: np.ndarray, full: np.ndarray, meaning: np.ndarray) -> np.ndarray:
    """The values again; ``meaning`` has one for every byte."""
    values = meaning[short]
    values[short == _FULL] = full
    return values


def _answer(asked: pa.Table, frequent: np.ndarray) -> pa.Table:
    """Add up what all chunks have counted of one shard's words and pairs, and tell each chunk the sums."""
    words, n_words = _flat(asked["words"])
    keys, word = np.unique(words, return_inverse=True)
    totals = np.bincount(word, _long(asked, "word_counts"), len(keys)).astype(np.int64)
    contexts = _words(asked, "contexts", frequent)[0]
    nodes = np.unique(contexts)
    place = EliasFano(nodes, 1 << 62).find(contexts)
    sums, size = _short_lists("words", np.minimum(totals, _FULL).astype(np.int8)[word], totals[word], n_words, pa.int64()), len(nodes)
    # The places found on one level are the nodes of the next.
    for level, followed in (("pair", "followed"), ("triple", "thirds")):
        after, n = _words(asked, f"{level}s", frequent)
        counts, node = _long(asked, f"{level}_counts"), np.repeat(place, _long(asked, followed))
        after, seen = after & ((1 << WORD_BITS) - 1), counts > 0
        found = Successors(size, (node[seen] << WORD_BITS) | after[seen], counts[seen])
        place, log = found.find(node, after)
        size = found.keys.n
        sums |= _short_lists(f"{level}s", _COUNT_OF[log], log, n, pa.int16())
    # The shard's own totals go with its first answer only, so that they add up over all answers.
    first = np.arange(len(asked)) == 0
    return pa.table({"chunk": asked["chunk"], "shard": asked["shard"], **sums,
                     "total": first * totals.sum(), "distinct": first * (totals > 0).sum()})


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every whole text, by a model learnt from the rows where ``learn`` is true.

    Reads ``doc_id`` and ``text``. Tokens are words with ASCII letters lower-cased, and one end per
    text. Returns ``doc_id``, ``learnt``, ``n_tokens``, ``n_known`` (tokens that the learnt texts
    have), ``train_tokens``, ``base_score`` (add-one smoothed word frequencies) and ``score``. A null
    text is empty and has its end only; repeated rows are learnt and scored each time. If nothing is
    learnt, every token is unknown and has probability one.
    """
    keyed, shards = chunked(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learnt")),
                            CHUNK_BYTES, SHARD_BYTES)

    columns = {"chunk": "long", "shard": "long", "words": "array<long>", "contexts": "array<smallint>", "contexts_full": "array<long>",
               "pairs": "array<smallint>", "pairs_full": "array<int>", "triples": "array<smallint>", "triples_full": "array<int>"}
    columns |= {name: "array<tinyint>" for name in _COUNTS} | {f"{name}_full": "array<int>" for name in _COUNTS}
    question = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    arrow = {"long": pa.int64(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
             "array<smallint>": pa.list_(pa.int16()), "array<tinyint>": pa.list_(pa.int8())}
    kinds = pa.schema([(name, arrow[kind]) for name, kind in columns.items()])

    # One chunk's words stand for all: those that it lacks take more bytes, but are treated alike.
    some = keyed.where(F.col(CHUNK) == 0).groupBy(CHUNK).applyInArrow(_frequent, "words array<long>").first()
    frequent = np.array(some.words if some else [], np.int64)

    def ask(rows: pa.Table) -> pa.Table:
        own = _Chunk(rows["text"], shards)
        word_counts, pair_counts, triple_counts = own.counts(np.asarray(rows["learnt"]))
        codes, out = own.codes(frequent), []
        for shard, (word, pair, triple) in enumerate(zip(*own.places)):
            if len(word) or len(pair):
                row = own.question(shard, codes) | {"word_counts": word_counts[word], "pair_counts": pair_counts[pair],
                                                    "triple_counts": triple_counts[triple]}
                for name in _COUNTS:
                    row |= _short(name, row[name])
                out.append(row | {"chunk": rows[CHUNK][0].as_py(), "shard": shard, "words": own.words[word]})
        return pa.Table.from_pylist(out, kinds)

    asked = keyed.groupBy(CHUNK).applyInArrow(ask, question)
    answers = settle(asked.groupBy("shard").applyInArrow(
        lambda asked: _answer(asked, frequent),
        "chunk long, shard long, words array<tinyint>, words_full array<long>, pairs array<tinyint>, pairs_full array<smallint>, "
        "triples array<tinyint>, triples_full array<smallint>, total long, distinct long"))
    total, distinct = answers.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def summed(texts: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Chunk(texts["text"], shards)
        n, logs, logs3 = (np.zeros(len(x), np.int64) for x in (own.words, own.pairs, own.triples))
        for i, shard in enumerate(answers["shard"].to_pylist()):
            for name, found, places, meaning in (("words", n, own.places[0], np.arange(_FULL + 1)), ("pairs", logs, own.places[1], _SMALL),
                                                 ("triples", logs3, own.places[2], _SMALL)):
                found[places[shard]] = _whole(*(np.asarray(answers[c][i].values) for c in (name, f"{name}_full")), meaning)
        unknown = DISCOUNT * distinct / total if total else 1.0
        share = np.where(n > 0, (n - DISCOUNT) / max(total, 1), unknown)
        before, after = own.pairs >> 32, own.pairs & 0xFFFFFFFF
        followed = np.where(logs > 0, 10.0 ** ((logs - 1) * STEP), 0) / np.maximum(n[before], 1)
        # After a word that was never learnt, only the share in all texts counts.
        weight = np.where(n[before] > 0, CONTEXT_WEIGHT, 0)
        after_one = (1 - weight) * share[after] + weight * np.minimum(followed, 1)
        score = np.log10(after_one)[own.pair]
        first_two, last_two = logs[own.triples >> 32], np.zeros(len(own.triples), np.int64)
        last_two[own.triple] = own.pair[own.inner]
        followed = np.where(logs3 > 0, 10.0 ** ((logs3 - first_two) * STEP), 0)
        weight = np.where(first_two > 0, CONTEXT_WEIGHT, 0)
        score[own.inner] = np.log10((1 - weight) * after_one[last_two] + weight * np.minimum(followed, 1))[own.triple]
        starts = np.cumsum(own.lengths) - own.lengths
        add = lambda values: np.add.reduceat(values, starts)
        return pa.table({"doc_id": texts["doc_id"], "learnt": texts["learnt"], "n_tokens": own.lengths,
                         "n_known": add((n > 0).astype(np.int64)[own.tokens]), "train_tokens": np.full(len(starts), total),
                         "base_score": add(np.log10((n + 1) / (total + distinct + 1))[own.tokens]), "score": add(score)})

    return (keyed.groupBy(CHUNK).cogroup(answers.groupBy("chunk"))
            .applyInArrow(summed, "doc_id long, learnt boolean, n_tokens long, n_known long, train_tokens long, "
                                  "base_score double, score double"))
