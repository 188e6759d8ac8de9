"""Near-duplicate groups by SimHash fingerprints and a self-join of binary tries.

Fingerprints that differ in at most ``distance`` of 64 bits agree on ``kept`` whole blocks, if the
bits are cut into distance + kept blocks. One trie per choice of blocks has those blocks' bits at
the top: two fingerprints in reach of each other then hang below one common node of some trie. The
join starts at these nodes with the pair (node, node), descends both sides together, counts the bits
in which they differ and drops a pair as soon as it has more than ``distance``. Spark deals the top
nodes out to tasks; a task returns only the links that hold its groups together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.graph import components, merge_labels
from retention.llm.storage import settle
from retention.llm.text import ranges

BITS = 64
#: Blocks on which two linked fingerprints surely agree; they form the top of each trie.
KEPT_BLOCKS = 2
#: Two nodes are compared fingerprint by fingerprint once they have at most so many pairs.
LEAF = 64
#: Fingerprint pairs, and pairs of nodes, that are handled at once.
FRONTIER, PAIRS = 1 << 20, 1 << 14


def fingerprint_of(words: list[bytes], shingle: int, hashed) -> int:
    """SimHash of the word sequence as a signed 64-bit integer; no words: 0."""
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - k + 1].tolist()
    ends = ends[k - 1:].tolist()
    hashes = np.array([hashed(joined[a:b]) for a, b in zip(starts, ends)], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """64-bit SimHash of a text column's word shingles (ASCII letters lower-cased, repeats counted)."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashed = partial(xxhash.xxh64_intdigest, seed=42)
        for batch in batches:
            yield pa.array([fingerprint_of((t.as_py() or "").encode().lower().split(), shingle, hashed) for t in batch],
                           pa.int64())

    return simhash(text)


def trie_tops(distance: int, kept: int = KEPT_BLOCKS) -> list[int]:
    """Bit masks of the tries' top levels: every choice of ``kept`` among distance + kept blocks."""
    blocks = np.array_split(np.arange(BITS), distance + kept)
    return [sum(1 << int(b) for i in chosen for b in blocks[i]) for chosen in combinations(range(len(blocks)), kept)]


def join_tries(tops: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (item, item) that join all fingerprints of one top node within ``distance`` bits of each other.

    ``prints`` (uint64) must be sorted by (top, print), so that a trie node is a range of this order.
    """
    labels = np.arange(len(prints))
    cuts = np.flatnonzero(np.concatenate([[True], tops[1:] != tops[:-1], [True]]))
    first, size = cuts[:-1], np.diff(cuts)
    small = (size > 1) & (size <= LEAF)
    for some in np.array_split(np.flatnonzero(small), int(size[small].sum()) * LEAF // FRONTIER + 1):
        labels = _join_leaves(labels, prints, first[some], size[some], first[some], size[some], distance)
    for a, n in zip(first[size > LEAF].tolist(), size[size > LEAF].tolist()):
        labels[a:a + n] = a + _join_node(prints[a:a + n], distance)
    items = np.flatnonzero(labels != np.arange(len(prints)))
    return items, labels[items]


def _join_leaves(labels: np.ndarray, prints: np.ndarray, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray,
                 distance: int) -> np.ndarray:
    """Labels after comparing the fingerprints of each pair of small nodes a and b."""
    left = ranges(a, n_a)
    times = np.repeat(n_b, n_a)
    left, right = np.repeat(left, times), ranges(np.repeat(b, n_a), times)
    near = (left < right) & (np.bitwise_count(prints[left] ^ prints[right]) <= distance)
    return merge_labels(labels, left[near], right[near])


def _join_node(prints: np.ndarray, distance: int) -> np.ndarray:
    """Component of each of one node's sorted fingerprints, by descending into pairs of its subtries.

    Pairs whose two sides already belong to one component are skipped, so a dense group of near copies is
    joined without looking at all of its pairs.
    """
    labels = np.arange(len(prints))
    root = np.array([0]), np.array([len(prints)])
    # Depth first: (depth, left node, right node, bits that differ so far).
    stack = [(0, *root, *root, np.zeros(1, np.int64))]
    while stack:
        depth, al, ah, bl, bh, off = stack.pop()
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        go = ~((changes[al] == changes[ah - 1]) & (changes[bl] == changes[bh - 1]) & (labels[al] == labels[bl]))
        al, ah, bl, bh, off = al[go], ah[go], bl[go], bh[go], off[go]
        leaf = (ah - al) * (bh - bl) <= LEAF
        if leaf.any():
            labels = _join_leaves(labels, prints, al[leaf], (ah - al)[leaf], bl[leaf], (bh - bl)[leaf], distance)
        al, ah, bl, bh, off = al[~leaf], ah[~leaf], bl[~leaf], bh[~leaf], off[~leaf]
        if not len(al) or depth == BITS:
            continue
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(BITS - 1 - depth)) & np.uint64(1))]).astype(np.int64)
        am, bm = ah - (ones[ah] - ones[al]), bh - (ones[bh] - ones[bl])
        twins = (al == bl) & (ah == bh)
        # The pairs without a new difference come last, so they are taken first and join close relatives.
        for k, (pl, ph, ql, qh, o) in enumerate([(al, am, bm, bh, off + 1), (am, ah, bl, bm, off + 1), (am, ah, bm, bh, off),
                                                 (al, am, bl, bm, off)]):
            at = np.flatnonzero((ph > pl) & (qh > ql) & (o <= distance) & ~(twins & (k == 1)))
            stack += [(depth + 1, pl[i], ph[i], ql[i], qh[i], o[i]) for s in range(0, len(at), PAIRS)
                      if len(i := at[s:s + PAIRS])]
    return labels


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links a - b that connect all distinct fingerprints (column ``fingerprint``) within the distance."""
    tops = [m - (1 << 64) if m >> 63 else m for m in trie_tops(distance)]
    nodes = F.array(*[F.struct(F.lit(i).alias("trie"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(tops)])
    dealt = (prints.select("fingerprint", F.explode(nodes).alias("top"))
             .select("fingerprint", F.xxhash64("top").alias("top"))
             .repartition(F.col("top")))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.asarray(b["top"]), np.asarray(b["fingerprint"]).view(np.uint64)) for b in batches if b.num_rows]
        if held:
            top, bits = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((bits, top))
            top, bits = top[order], bits[order]
            a, b = join_tries(top, bits, distance)
            yield pa.RecordBatch.from_arrays([pa.array(bits[a].view(np.int64)), pa.array(bits[b].view(np.int64))], ["a", "b"])

    return dealt.mapInArrow(joined, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Fingerprint and group of every document.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest doc_id reachable over links of at most ``distance`` differing
    bits, itself included. A null text or one without words has fingerprint zero and is linked like
    any other; repeated rows stay repeated; null ids never name a group unless it has no other.
    """
    own = settle(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")))
    grouped = _grouped(own.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), distance)
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "root").select("fingerprint", "component_id")
    return own.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The row with the smallest ``doc_id`` of every near-duplicate group, with all its columns.

    Groups are those of ``near_duplicates``, told apart by their texts: ids may be null or shared by
    different texts. A null id is kept only if its group has no other; ties go to the smaller digest of the text.
    """
    digest = F.coalesce(F.md5("text"), F.lit(""))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest"))
    own = docs.select(fingerprints(F.col("text"), shingle).alias("fingerprint"), row.alias("row"))
    kept = (_grouped(own.groupBy("fingerprint").agg(F.min("row").alias("least")), distance)
            .groupBy("root").agg(F.min("least").alias("least"))
            .select(F.col("least.doc_id").alias("kept_id"), F.col("least.digest").alias("kept_digest")))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    return (docs.withColumn("digest", digest).join(kept, same, "left_semi")
            .dropDuplicates(["doc_id", "digest"]).select(docs.columns))


def _grouped(distinct: DataFrame, distance: int) -> DataFrame:
    """Add to distinct fingerprints the ``root`` of their group, which is one of its fingerprints."""
    distinct = settle(distinct)
    roots = components(near_links(distinct, distance))
    return (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
            .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
