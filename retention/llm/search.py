"""Exact top-k full-text search by BM25 with block-max pruning.

Documents are dealt into shards, each with an inverted index whose postings are cut into blocks of
documents with their largest weight per term. A query sums these into an upper bound for every block and
opens blocks from the highest bound down, until no block can hold a better document than the k found.
Document frequencies and the mean length come from the whole corpus, so the shards' results merge exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.llm.exchange import CHUNK, chunked
from retention.llm.storage import settle
from retention.llm.text import ranges

K1, B = 1.2, 0.75
SHARD_BYTES, QUERY_BYTES = 24 << 20, 12 << 20
BLOCK = 128


def _terms(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term (hash of the lower-cased word) and count of every term of every text; and the texts' words."""
    words = [(t or "").encode().lower().split() for t in texts.to_pylist()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes, distinct = pd.factorize(np.array([w for t in words for w in t], dtype=object))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct)).view(np.int64)
    pairs, counts = np.unique(np.repeat(np.arange(len(words)), lengths) * max(len(distinct), 1) + codes, return_counts=True)
    text, code = np.divmod(pairs, max(len(distinct), 1))
    return text, hashes[code], counts, lengths


class ShardIndex:
    """Inverted index of one shard."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray, mean: float):
        order = np.lexsort((doc, term))
        self.ids, self.doc, term, count = ids, doc[order], term[order], count[order]
        self.weight = count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[self.doc] / mean))
        block = self.doc // BLOCK
        new_term = np.concatenate([[True], term[1:] != term[:-1]])[:len(term)]
        # A cell is the part of a term's postings that lies in one block.
        self.cell = np.append(np.flatnonzero(new_term | np.concatenate([[True], block[1:] != block[:-1]])[:len(term)]), len(term))
        self.cell_block = block[self.cell[:-1]]
        self.peak = np.maximum.reduceat(self.weight, self.cell[:-1]) if len(term) else self.weight
        first = np.flatnonzero(new_term)
        self.terms, self.cells = term[first], np.append(np.searchsorted(self.cell[:-1], first), len(self.cell) - 1)
        self.blocks = -(-len(ids) // BLOCK)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents with any of the terms, ties to the smaller id."""
        if not len(self.terms):
            return self.ids[:0], self.weight[:0]
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        place, weights = place[known], weights[known]
        sizes = self.cells[place + 1] - self.cells[place]
        cells, own = ranges(self.cells[place], sizes), np.repeat(weights, sizes)
        bound = np.bincount(self.cell_block[cells], own * self.peak[cells], self.blocks)
        order = np.argsort(-bound, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        turn = rank[self.cell_block[cells]]
        by_turn = np.argsort(turn, kind="stable")
        cells, own, turn = cells[by_turn], own[by_turn], turn[by_turn]
        best, score, at, step = self.ids[:0], self.weight[:0], 0, 2
        # The margin covers rounding, since a bound and a score add up in different orders.
        while at < self.blocks and bound[order[at]] > 0 and (len(best) < k or bound[order[at]] * (1 + 1e-9) >= score[-1]):
            a, b = np.searchsorted(turn, [at, at + step])
            counts = self.cell[cells[a:b] + 1] - self.cell[cells[a:b]]
            posting = ranges(self.cell[cells[a:b]], counts)
            sums = np.bincount(self.doc[posting], np.repeat(own[a:b], counts) * self.weight[posting])
            found = np.flatnonzero(sums)
            best, score = np.concatenate([best, self.ids[found]]), np.concatenate([score, sums[found]])
            top = np.lexsort((best, -score))[:k]
            best, score, at, step = best[top], score[top], at + step, step * 2
        return best, score


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k documents of highest BM25 score for every query text.

    Both tables have ``doc_id`` and ``text``; a query is a whole text, and a word that it repeats counts each
    time. Words are compared with ASCII letters lower-cased. Returns ``query_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``, ties to the smaller id. Documents without any word of the query are not
    found; a null or empty query finds nothing; a null id takes no part; repeated rows are found each
    time, and a repeated query id asks all of its texts at once.
    """
    docs, queries = (x.where(F.col("doc_id").isNotNull()).select("doc_id", "text") for x in (docs, queries))
    keyed, _ = chunked(docs, SHARD_BYTES)
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // QUERY_BYTES) + 1

    def frequencies(rows: pa.Table) -> pa.Table:
        _, term, _, lengths = _terms(rows["text"])
        terms, counts = np.unique(term, return_counts=True)
        # The shard's documents and words go with a row that has no term.
        return pa.table({"term": pa.array([None, *terms.tolist()], pa.int64()), "n": np.append(len(lengths), counts),
                         "words": np.append(lengths.sum(), np.zeros(len(counts), np.int64))})

    seen = settle(keyed.groupBy(CHUNK).applyInArrow(frequencies, "term long, n long, words long")
                       .groupBy("term").agg(F.sum("n").alias("n"), F.sum("words").alias("words")))
    total, words = (seen.where(F.col("term").isNull()).select("n", "words").first() or (0, 0))
    mean = max(words, 1) / max(total, 1)

    def asked(batches):
        for batch in batches:
            text, term, count, _ = _terms(pa.chunked_array([batch["text"]]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(text)), pa.array(term), pa.array(count)], ["query_id", "term", "n"])

    idf = F.log(1 + (total - F.col("df") + 0.5) / (F.col("df") + 0.5))
    wanted = (queries.mapInArrow(asked, "query_id long, term long, n long").groupBy("query_id", "term").agg(F.sum("n").alias("n"))
              .join(seen.select("term", F.col("n").alias("df")), "term")
              .groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", (F.col("n") * idf).alias("weight")))).alias("own"))
              .select("query_id", F.col("own.term").alias("terms"), F.col("own.weight").alias("weights"),
                      F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part")))
    shards = keyed.agg(F.max(CHUNK)).first()[0]
    wanted = settle(wanted).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards or 0).cast("long"))))
    held = keyed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def found(rows: pa.Table, asked: pa.Table) -> pa.Table:
        hits = []
        if len(rows) and len(asked):
            doc, term, count, lengths = _terms(rows["text"])
            index = ShardIndex(np.asarray(rows["doc_id"]), lengths, doc, term, count, mean)
            for query, terms, weights in zip(asked["query_id"].to_pylist(), asked["terms"], asked["weights"]):
                ids, scores = index.search(np.asarray(terms.values), np.asarray(weights.values), k)
                hits.append((np.full(len(ids), query), ids, scores))
        query, ids, scores = (np.concatenate(x) for x in zip(*hits)) if hits else ([], [], [])
        return pa.table({"query_id": pa.array(query, pa.int64()), "doc_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())})

    hits = held.groupBy(CHUNK, "part").cogroup(wanted.groupBy("shard", "part")).applyInArrow(found, "query_id long, doc_id long, score double")
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (hits.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))
