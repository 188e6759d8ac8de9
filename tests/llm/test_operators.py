"""Each operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from retention.llm import (bpe, exchange, jobs, language, mixing, neighbours, passages, scoring, search, simhash, suffixes,
                           toxicity, trie)


def test_cover_has_every_distance():
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))


def test_tokens_equal_the_library_and_decode(docs, no_docs):
    ranks = jobs.ranks()
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        assert r.ids == own.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    assert bpe.decode(bpe.encode(no_docs, ranks), ranks).count() == 0


def test_tokens_of_long_pieces_equal_the_library(spark):
    # Made-up pieces without a place to split: random letters, bases of a genome, Chinese signs, one sign only.
    rng = random.Random(11)
    texts = ["".join(rng.choices(letters, k=n)) for letters, n in (
        ("abcdefghijklmnopqrstuvwxyz", 200_000), ("ACGT", 100_000), ([chr(c) for c in range(0x4E00, 0x5600)], 50_000), ("=", 100_001), ("ab", 5_000))]
    ranks = jobs.ranks()
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.encode(spark.createDataFrame([(t,) for t in texts], "text string"), ranks).collect():
        assert r.ids == own.encode_ordinary(r.text)


def cut_by_hand(items: list, size: int) -> list[list[bool]]:
    seen = Counter(hash(x[i:i + size]) for x in items for i in range(len(x) - size + 1))
    out = []
    for x in items:
        gone = [False] * len(x)
        for i in range(len(x) - size + 1):
            if seen[hash(x[i:i + size])] > 1:
                gone[i:i + size] = [True] * size
        out.append(gone)
    return out


@pytest.mark.parametrize("hot", [50_000, 2])
def test_repeated_strings(docs, no_docs, monkeypatch, hot):
    monkeypatch.setattr(suffixes, "HOT_RUNS", hot)
    got = suffixes.remove_repeated_strings(docs, 200).collect()
    data = [(r.text or "").encode() for r in got]
    for r, x, gone in zip(got, data, cut_by_hand(data, 200)):
        assert bytes(r.kept) == bytes(b for b, g in zip(x, gone) if not g) and r.n_bytes == len(x)
        assert sum(b - a for a, b in r.removed) == sum(gone)
    assert suffixes.remove_repeated_strings(no_docs, 200).count() == 0


def test_repeated_passages(docs, no_docs):
    got = passages.remove_repeated_passages(docs, 35).collect()
    words = [tuple((r.text or "").encode().split()) for r in got]
    for r, x, gone in zip(got, words, cut_by_hand(words, 35)):
        assert r.kept.encode() == b" ".join(w for w, g in zip(x, gone) if not g) and (r.n_words, r.n_removed) == (len(x), sum(gone))
    assert passages.remove_repeated_passages(no_docs, 35).count() == 0


def test_near_duplicates(docs, no_docs, rows):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: fingerprint(r[1]) for r in rows}
    group = {d: d for d in prints}
    for _ in prints:
        group = {d: min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 4) for d in prints}
    got = simhash.near_duplicates(docs, 4, 4).collect()
    assert sorted((r.doc_id, int(r.fingerprint, 16), r.component_id) for r in got) == sorted((r[0], prints[r[0]], group[r[0]]) for r in rows)
    assert simhash.near_duplicates(no_docs, 4, 4).count() == 0


def test_dense_trie_node():
    rng = np.random.default_rng(2)
    prints = np.unique(np.uint64(77) ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64))
                       ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)))
    assert len(set(simhash._join_node(prints, 4).tolist())) == 1


def test_mix(docs, no_docs):
    got = mixing.mix(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()), key=str)
    taken, by = defaultdict(int), {}
    for r in got:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        by[r.source] = (r.target, r.source_size, max(r.size, by.get(r.source, (0, 0, 0))[2]))
    assert sum(t for t, _, _ in by.values()) == pytest.approx(1.5 * sum(s for _, s, _ in by.values()))
    assert all(t <= 2 * s + 1e-6 and abs(taken[k] - t) <= 3 * most for k, (t, s, most) in by.items())
    assert mixing.mix(no_docs).count() == 0


def test_languages(docs, no_docs):
    model = language.train(docs.where("doc_id % 4 <> 2"))
    got = language.predict(docs, model).where("doc_id < 60").collect()
    assert np.mean([r.lang_pred == r.lang for r in got if r.lang]) > 0.9
    assert {r.lang_pred for r in language.predict(docs, model).where("doc_id in (63, 64, 65, 66)").collect()} == {"und"}
    assert language.train(no_docs) is None and language.predict(docs, None).where("lang_pred <> 'und'").count() == 0


def test_language_of_many_copies_is_learnt(spark):
    # Made-up texts: each language has one text only, in 5,000 copies, so a draw by rows would miss nearly all of them.
    rows = [(f"{c * 3} {c}{c}x {c}y", f"l{c}") for c in "abcdefgh"]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.train(docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(5_000)))))
    assert model.languages == sorted(lang for _, lang in rows)
    assert language.predict(docs, model).where("lang_pred <> lang").count() == 0


def test_toxicity(spark, no_docs):
    # Made-up insults stand for toxic texts.
    bad = ["blorghead", "snarfwit", "grumblefink"]
    rows = [(i, f"text {i} about weather and trees number {i * 17}" + (f" you {bad[i % 3]} " * 2 if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(200)] + [(500, None, 0), (501, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.build_index(docs.where("doc_id % 5 <> 1"), docs)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, index).collect()}
    assert all((got[i].toxicity >= 0.3) == (i % 4 == 0) and 0 <= got[i].toxicity <= 1 for i in range(200))
    assert got[0].evidence and got[500].toxicity < 0.3 and got[501].toxicity < 0.3
    empty = no_docs.withColumn("toxic", F.lit(1))
    assert toxicity.score_toxicity(docs, toxicity.build_index(empty, empty)).where("toxicity <> 0").count() == 0


def test_scores(docs, no_docs):
    got = scoring.score_texts(docs, F.col("doc_id") % 7 != 2).collect()
    tokens = lambda t: (t or "").encode().lower().split() + [b"\n"]
    texts = {r.doc_id: r.text for r in docs.collect()}
    counts = Counter(w for r in got if r.learnt for w in tokens(texts[r.doc_id]))
    total, distinct = sum(counts.values()), len(counts)
    for r in got:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert r.score <= 0
    assert scoring.score_texts(no_docs, F.lit(True)).count() == 0
    assert all(r.score == 0 for r in scoring.score_texts(docs, F.lit(False)).collect())


def test_scoring_sends_frequent_words_and_small_counts_short():
    # Made-up texts of few words, as in any language most words are frequent ones.
    rng = np.random.default_rng(3)
    texts = pa.chunked_array([[" ".join(f"w{i}" for i in rng.integers(0, 400, 2_000)) for _ in range(20)]])
    chunk = scoring._Chunk(texts, 1)
    frequent = np.array(scoring._frequent(pa.table({"text": texts}))["words"][0].as_py())
    asked = chunk.question(0, chunk.codes(frequent[::2]))
    for name, keys in (("pairs", chunk.pairs), ("triples", chunk.triples)):
        table = pa.table({n: pa.array([asked[n]]) for n in (name, f"{name}_full")})
        words, lengths = scoring._words(table, name, frequent[::2])
        assert (scoring._after(words) == scoring._after(chunk.words[keys & 0xFFFFFFFF])).all() and lengths.tolist() == [len(keys)]
    short = chunk.question(0, chunk.codes(frequent))
    assert short["triples"].nbytes + short["triples_full"].nbytes == 2 * len(chunk.triples)
    logs = np.array([0, 1, *np.round(np.log10([2, 126, 127, 128, 9_000_000]) / scoring.STEP) + 1], np.int16)
    back = scoring._short_lists("x", scoring._COUNT_OF[logs], logs, np.array([0, 5, 2]), pa.int16())
    assert back["x"].value_lengths().to_pylist() == [0, 5, 2] and back["x_full"].value_lengths().to_pylist() == [0, 1, 2]
    assert (scoring._whole(*(np.asarray(back[n].flatten()) for n in ("x", "x_full")), scoring._SMALL) == logs).all()


def test_scores_follow_the_order_of_three_words(spark):
    # Both made-up texts have the same word pairs.
    learnt, other = "x a y a w a z", "x a w a y a z"
    docs = spark.createDataFrame([(i, learnt) for i in range(9)] + [(10, learnt), (11, other)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in scoring.score_texts(docs, F.col("doc_id") < 9).collect()}
    end = "end"
    grams = lambda text, n: Counter(zip(*([end, *text.split(), end][i:] for i in range(n))))
    one, two, three = (grams(learnt, n) for n in (1, 2, 3))
    one[end,] = 1

    def score(text):
        words, total = [end, *text.split(), end], 0
        for i in range(1, len(words)):
            p = .8 * (one[words[i],] * 9 - .75) / 72 + .2 * two[*words[i - 1:i + 1]] / one[words[i - 1],]
            if i > 1:
                p = .8 * p + .2 * three[*words[i - 2:i + 1]] / two[*words[i - 2:i]]
            total += np.log10(p)
        return total

    assert got[10] > got[11] + 0.1
    assert (got[10], got[11]) == pytest.approx((score(learnt), score(other)), abs=0.01)


def test_elias_fano_finds_what_it_holds():
    rng = np.random.default_rng(1)
    for n, universe in ((1, 3), (50, 50), (700, 90_000)):
        keys = np.sort(rng.choice(universe, n, replace=False))
        want = np.full(universe, -1)
        want[keys] = np.arange(n)
        assert (trie.EliasFano(keys, universe).find(np.arange(universe)) == want).all()


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(16).tolist()) for i in range(600)]
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (5, rows[5][1]), (None, rows[6][1])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = defaultdict(set)
    for r in neighbours.nearest_neighbours(table, table.where("id % 20 = 0"), 20).collect():
        found[r.query_id].add(r.id)
    data = np.array([v for _, v in rows])
    recall = []
    for q in range(0, 600, 20):
        score = data @ data[q]
        score[q] = -np.inf
        recall.append(len(set(np.argsort(-score)[:20].tolist()) & found[q]) / 20)
    assert np.mean(recall) >= 0.9 and 600 not in found
    empty = table.where("id < 0")
    assert neighbours.nearest_neighbours(empty, empty, 20).count() == 0


def test_search(docs, no_docs):
    texts = {r.doc_id: (r.text or "").lower().split() for r in docs.dropDuplicates(["doc_id"]).collect()}
    one_each = docs.dropDuplicates(["doc_id"])
    mean, n = sum(map(len, texts.values())) / len(texts), len(texts)
    df = Counter(w for t in texts.values() for w in set(t))

    def score(query, doc):
        counts = Counter(doc)
        return sum(k * np.log(1 + (n - df[w] + .5) / (df[w] + .5)) * counts[w] * 2.2 / (counts[w] + 1.2 * (.25 + .75 * len(doc) / mean))
                   for w, k in Counter(query).items())

    got = defaultdict(list)
    for r in search.search_documents(one_each, one_each.where("doc_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.score)
    for q in range(0, len(texts), 20):
        want = sorted((s for t in texts.values() if (s := score(texts[q], t)) > 0), reverse=True)[:5]
        assert got[q] == pytest.approx(want)
    assert search.search_documents(no_docs, no_docs, 5).count() == 0


def test_pipeline_stages(spark, docs, no_docs):
    import corpus_pipeline
    # Columns that operators use for themselves: the stages must hand them on as they are.
    taken = ("kept", "copies", "digest", "lang_pred", "component_id", "removed", "chunk_of_texts", "size", "target", "own.id")
    for table in (docs, no_docs):
        table = table.drop("kept", "chunk").withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in taken})
        columns = table.columns
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            table = stage(spark, table, os.devnull).cache()
            if i < len(corpus_pipeline.STAGES) - 1:
                assert table.columns == columns
                assert all(r[name] == f"{name}{r.doc_id}" for r in table.collect() for name in taken)
            table.count()


def test_near_duplicate_stage_keeps_different_texts_without_own_id(spark, rows):
    import corpus_pipeline
    texts = [r[1] for r in rows[1:7]]
    ids = [None, None, None, 4, 4, 9]
    table = spark.createDataFrame([*zip(ids, texts), (None, texts[0]), (None, texts[5]), (4, texts[3])], "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, table, os.devnull)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(zip(ids, texts), key=str)


def test_window_hashes_depend_on_content_only():
    items = np.random.default_rng(4).integers(0, 9, 300).astype(np.uint64)
    twice = np.concatenate([items, items])
    for size in (1, 5, 15, 35):
        hashes = exchange.window_hashes(twice, size)
        assert len(hashes) == 601 - size and (hashes[:301 - size] == hashes[300:]).all()
