"""Remove byte strings that occur more than once in the corpus, by a suffix sort that compares hashes.

Every window of ``length`` bytes has an anchor: the place of its smallest short-gram hash. Equal windows
have equal anchors at the same offset, so only windows that share an anchor's gram need comparing. Runs
of windows with one anchor are told apart by hash first: a run that occurs elsewhere as a whole is
settled. Of the others, one copy of each goes to the shard of its gram. There the suffixes that start at
the runs' windows are merge-sorted. Two suffixes are compared by their longest common extension, found
by binary search over prefix hashes, and the next byte. Neighbours in this order that agree on
``length`` bytes are repeats; their bytes are compared to rule out a collision of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from retention.llm.exchange import CHUNK, by_shard, chunked, shard_of
from retention.llm.storage import settle, tidy
from retention.llm.text import byte_chunks, flat_bytes, ranges

#: Bytes of the gram that anchors a window.
GRAM = 48
CHUNK_BYTES, SLICE_BYTES, SHARD_BYTES = 8 << 20, 1 << 20, 32 << 20
#: Suffixes that a shard sorts at once.
SORTED_AT_ONCE = 1 << 18
#: A gram with more different runs than this has them cut into single windows, dealt by their own hash.
HOT_RUNS = 50_000
SETTLED, SEND, CUT = 1, 2, 4

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


class PrefixHashes:
    """Polynomial hashes of all prefixes, from which any substring's hash follows at once.

    Substrings compared here are far shorter than 1,024 bytes, where this kind of hash has no known weak texts.
    """

    def __init__(self, data: np.ndarray):
        def powers(base: int) -> np.ndarray:
            out = np.full(len(data) + 1, base, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers(_BASE)[:-1], out=self.sums[1:])
        self.shift = powers(pow(_BASE, -1, 1 << 64))

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.shift[start]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Runs:
    """Runs of windows that share an anchor, in some texts' bytes."""

    def __init__(self, texts: pa.Array, length: int):
        self.data, self.ends = flat_bytes(texts)
        self.length = length
        sizes = np.diff(self.ends)
        n, width = len(self.data), length - GRAM + 1
        if n < length:
            self.first = self.count = self.offset = np.zeros(0, np.int64)
            self.gram = self.name = np.zeros(0, np.int64)
            return
        self.hashes = PrefixHashes(self.data)
        grams = self.hashes.of(slice(0, n - GRAM + 1), slice(GRAM, n + 1))
        # Hash above, position below: the smallest key is the leftmost smallest hash.
        bits = np.uint64(int(n).bit_length())
        keys = np.full(-(-len(grams) // width) * width, ~np.uint64(0))
        keys[:len(grams)] = (_mix(grams) >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
        blocks = keys.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = n - length + 1
        anchor = (np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows]) & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
        inside = np.zeros(windows, bool)
        long_ = sizes >= length
        inside[ranges(self.ends[:-1][long_], sizes[long_] - length + 1)] = True
        anchor[~inside] = -1
        new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        # Two texts never share a run: at least length - 1 starts between them are outside.
        edges = np.concatenate([np.flatnonzero(new), [windows]])
        real = anchor[edges[:-1]] >= 0
        self.first, self.count = edges[:-1][real], np.diff(edges)[real]
        self.offset = anchor[self.first] - self.first
        self.gram = grams[anchor[self.first]].view(np.int64)
        whole = self.hashes.of(self.first, self.first + self.count - 1 + length)
        self.name = _mix(whole + _mix((self.offset * 65536 + self.count).astype(np.uint64))).view(np.int64)


def _slices(texts: pa.ChunkedArray, length: int) -> Iterator[Runs]:
    for part in byte_chunks(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, SLICE_BYTES):
        yield Runs(part, length)


def _flat(rows: pa.Table, name: str) -> np.ndarray:
    return np.asarray(rows[name].combine_chunks().flatten())


def _sizes(rows: pa.Table, name: str) -> np.ndarray:
    return np.asarray(rows[name].combine_chunks().value_lengths()).astype(np.int64)


def classify_runs(rows: pa.Table) -> pa.Table:
    """Tell each chunk which of its runs occur elsewhere as a whole, and which to send for sorting."""
    gram, name, many, sizes = _flat(rows, "grams"), _flat(rows, "names"), _flat(rows, "many"), _sizes(rows, "names")
    order = np.lexsort((np.arange(len(name)), name, gram))
    g, n = gram[order], name[order]
    new_gram = np.concatenate([[True], g[1:] != g[:-1]])[:len(g)]
    new_name = new_gram | np.concatenate([[True], n[1:] != n[:-1]])[:len(g)]
    run = np.cumsum(new_name) - 1
    copies = np.bincount(run) + np.bincount(run, many[order]) if len(run) else np.zeros(0)
    different = np.bincount(np.cumsum(new_gram) - 1, new_name) if len(run) else np.zeros(0)
    rivals = different[np.cumsum(new_gram) - 1] if len(run) else different
    what = np.zeros(len(name), np.int8)
    what[order] = (SETTLED * (copies[run] > 1) + (SEND + CUT * (rivals > HOT_RUNS)) * (new_name & (rivals > 1))).astype(np.int8)
    kept = np.concatenate([[0], np.cumsum(what > 0)])[np.concatenate([[0], np.cumsum(sizes)])]
    ends = pa.array(kept, pa.int32())
    return pa.table({"chunk": rows["chunk"], "names": pa.ListArray.from_arrays(ends, pa.array(name[what > 0])),
                     "what": pa.ListArray.from_arrays(ends, pa.array(what[what > 0].astype(np.int32)))})


def _common(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Longest common extension of the suffixes at a and b, up to ``length``, by binary search."""
    out = np.where(hashes.of(a, a + length) == hashes.of(b, b + length), length, 0)
    open_ = np.flatnonzero(out == 0)
    a, b, same = a[open_], b[open_], np.zeros(len(open_), np.int64)
    step = 1 << (length.bit_length() - 1)
    while step:
        to = same + step
        fits = to < length
        to = np.where(fits, to, same)
        same = np.where(fits & (hashes.of(a + same, a + to) == hashes.of(b + same, b + to)), to, same)
        step >>= 1
    out[open_] = same
    return out


def sort_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge-sort the suffixes at ``starts`` by their first ``length`` bytes within each group (sorted numbers).

    Returns the order, and for each place whether the suffix agrees with the one before it on ``length`` bytes.
    """
    hashes, n = PrefixHashes(data), len(starts)
    edge = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if n else np.zeros(0, np.int64)
    size = np.diff(edge, append=n)
    low, high = np.repeat(edge, size), np.repeat(edge + size, size)
    order, width = np.arange(n), 1
    while n and width < size.max():
        at = np.flatnonzero(high - low > width)
        run = (at - low[at]) // width
        other = low[at] + (run ^ 1) * width
        end = np.minimum(other + width, high[at])
        here = other < high[at]
        left, right = other.copy(), np.maximum(end, other)
        right[~here] = left[~here]
        own = starts[order[at]]
        while len(open_ := np.flatnonzero(left < right)):
            middle = (left[open_] + right[open_]) >> 1
            x, y = starts[order[middle]], own[open_]
            same = _common(hashes, x, y, length)
            next_ = np.minimum(same, length - 1)
            # Equal suffixes keep their order: those of the left run go first.
            before = np.where(same == length, run[open_] & 1 == 1, data[x + next_] < data[y + next_])
            left[open_], right[open_] = np.where(before, middle + 1, left[open_]), np.where(before, right[open_], middle)
        place = low[at] + (run & ~1) * width + (at - low[at] - run * width) + (left - other) * here
        merged = order.copy()
        merged[place] = order[at]
        order, width = merged, width * 2
    alike = np.zeros(n, bool)
    pair = np.flatnonzero(group[1:] == group[:-1]) + 1
    a, b = starts[order[pair - 1]], starts[order[pair]]
    near = np.flatnonzero(hashes.of(a, a + length) == hashes.of(b, b + length))
    views = np.lib.stride_tricks.sliding_window_view(data, length) if len(data) >= length else None
    for i in range(0, len(near), 1 << 15):
        some = near[i:i + (1 << 15)]
        alike[pair[some]] = (views[a[some]] == views[b[some]]).all(1)
    return order, alike


def repeated_windows(gram: np.ndarray, offset: np.ndarray, count: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """For all windows of the given runs, one run after the other, whether another run has the same window.

    ``data`` holds the runs' bytes back to back. Windows can only be equal if they have the same gram
    at the same offset, so the suffixes are sorted within such groups.
    """
    begins = np.cumsum(count - 1 + length) - (count - 1 + length)
    windows = np.cumsum(count) - count
    out = np.zeros(int(count.sum()), bool)
    by_gram = np.argsort(gram, kind="stable")
    done = np.cumsum(count[by_gram])
    new = np.flatnonzero(np.concatenate([[True], gram[by_gram][1:] != gram[by_gram][:-1]])) if len(gram) else []
    cuts, last = [0], 0
    for edge in [*new[1:], len(gram)] if len(gram) else []:
        if done[edge - 1] - last >= SORTED_AT_ONCE or edge == len(gram):
            cuts.append(edge)
            last = done[edge - 1]
    for a, b in zip(cuts[:-1], cuts[1:]):
        runs = by_gram[a:b]
        sizes = count[runs] - 1 + length
        text, begin = data[ranges(begins[runs], sizes)], np.cumsum(sizes) - sizes
        inner = ranges(np.zeros(len(runs), np.int64), count[runs])
        own = np.repeat(np.arange(len(runs)), count[runs])
        grams = np.cumsum(np.concatenate([[0], gram[runs][1:] != gram[runs][:-1]]))
        group = grams[own] * (1 << 20) + offset[runs][own] - inner
        by_group = np.argsort(group, kind="stable")
        order, alike = sort_suffixes(text, (begin[own] + inner)[by_group], group[by_group], length)
        twice = alike.copy()
        twice[:-1] |= alike[1:]
        out[(windows[runs][own] + inner)[by_group][order[twice]]] = True
    return out


def remove_repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """Drop every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Reads ``doc_id`` and ``text``; adds ``n_bytes``, ``kept`` (the other bytes, joined) and ``removed`` (the
    maximal dropped spans, as start and end) to the documents' columns. All copies go, also within
    one document, and strings are judged on the input. A span can cut a character in two, so ``kept`` is
    binary. Null and empty texts have no bytes; columns with the results' names are replaced.
    ``length`` must be from 96 to 512.
    """
    if not 2 * GRAM <= length <= 512:
        raise ValueError(f"length must be from {2 * GRAM} to 512 bytes")
    docs = docs.drop("n_bytes", "kept", "removed")
    keyed, shards = chunked(docs, CHUNK_BYTES, SHARD_BYTES)
    texts = keyed.select("text", CHUNK)

    def ask(rows: pa.Table) -> pa.Table:
        found = [(r.gram, r.name) for r in _slices(rows["text"], length)]
        gram, name = (np.concatenate(x) for x in zip(*found))
        name, first, counts = np.unique(name, return_index=True, return_counts=True)
        gram = gram[first]
        return by_shard(rows[CHUNK][0].as_py(), shard_of(gram, shards), {"grams": gram, "names": name, "many": counts > 1})

    def send(rows: pa.Table, answers: pa.Table) -> pa.Table:
        names, what = _flat(answers, "names"), _flat(answers, "what")
        wanted = (what & SEND) > 0
        order = np.argsort(names[wanted])
        names, cut = names[wanted][order], (what[wanted][order] & CUT) > 0
        out, data, sent = [], [], np.zeros(len(names), bool)
        for runs in _slices(rows["text"], length) if len(names) else []:
            place = np.minimum(np.searchsorted(names, runs.name), len(names) - 1)
            place, at = np.unique(np.where(names[place] == runs.name, place, len(names)), return_index=True)
            new = (place < len(names)) & ~np.append(sent, True)[place]
            place, at = place[new], at[new]
            sent[place] = True
            # A run of a hot gram goes as single windows, whose own hash stands for the gram.
            parts = np.where(cut[place], runs.count[at], 1)
            own, inner = np.repeat(at, parts), ranges(np.zeros(len(at), np.int64), parts)
            single = np.repeat(cut[place], parts)
            start, count = runs.first[own] + inner, np.where(single, 1, runs.count[own])
            gram = runs.gram[own].copy()
            gram[single] = runs.hashes.of(start[single], start[single] + length).view(np.int64)
            out.append((gram, runs.name[own], inner, np.where(single, 0, runs.offset[own]), count))
            data += [runs.data[s:s + c - 1 + length].tobytes() for s, c in zip(start.tolist(), count.tolist())]
        gram, name, first, offset, count = (np.concatenate(x) for x in zip(*out)) if out else [np.zeros(0, np.int64)] * 5
        shard = shard_of(gram, shards)
        table = by_shard(rows[CHUNK][0].as_py(), shard,
                         {"grams": gram, "names": name, "firsts": first, "offsets": offset, "counts": count})
        order = np.argsort(shard, kind="stable")
        ends = np.append(np.unique(shard[order], return_index=True)[1], len(shard))
        return table.append_column("data", pa.array([b"".join(data[i] for i in order[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary()))

    def sort(rows: pa.Table) -> pa.Table:
        gram, offset, count = (_flat(rows, c) for c in ("grams", "offsets", "counts"))
        twice = repeated_windows(gram, offset, count, np.frombuffer(b"".join(rows["data"].to_pylist()), np.uint8), length)
        own = np.repeat(np.arange(len(count)), count)
        inner = ranges(_flat(rows, "firsts"), count)
        goes_on = np.concatenate([[False], twice[1:] & twice[:-1] & (own[1:] == own[:-1])])[:len(twice)]
        begin = np.flatnonzero(twice & ~goes_on)
        end = np.flatnonzero(twice & ~np.append(goes_on[1:], False)[:len(twice)])
        ends = pa.array(np.searchsorted(own[begin], np.concatenate([[0], np.cumsum(_sizes(rows, "names"))])), pa.int32())
        column = lambda x: pa.ListArray.from_arrays(ends, pa.array(x))
        return pa.table({"chunk": rows["chunk"], "names": column(_flat(rows, "names")[own[begin]]),
                         "begins": column(inner[begin]), "ends": column(inner[end] + 1)})

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        names, begins, ends = (_flat(answers, c) for c in ("names", "begins", "ends"))
        order = np.argsort(names, kind="stable")
        names, begins, ends = names[order], begins[order], ends[order]
        sizes, kept, removed = [], [], []
        for runs in _slices(rows["text"], length):
            a, b = np.searchsorted(names, runs.name), np.searchsorted(names, runs.name, side="right")
            own, found = np.repeat(np.arange(len(a)), b - a), ranges(a, b - a)
            edges = np.zeros(len(runs.data) + 1, np.int64)
            np.add.at(edges, runs.first[own] + begins[found], 1)
            np.subtract.at(edges, runs.first[own] + np.minimum(ends[found], runs.count[own]) - 1 + length, 1)
            gone = np.cumsum(edges)[:-1] > 0
            for s, e in zip(runs.ends[:-1].tolist(), runs.ends[1:].tolist()):
                flips = np.flatnonzero(np.diff(gone[s:e], prepend=False, append=False))
                sizes.append(e - s)
                kept.append(runs.data[s:e][~gone[s:e]].tobytes() if len(flips) else runs.data[s:e].tobytes())
                removed.append(flips.tolist())
        spans = pa.array([[f[i:i + 2] for i in range(0, len(f), 2)] for f in removed], pa.list_(pa.list_(pa.int64())))
        return (rows.drop_columns([CHUNK]).append_column("n_bytes", pa.array(sizes, pa.int64()))
                .append_column("kept", pa.array(kept, pa.binary())).append_column("removed", spans))

    asked = texts.groupBy(CHUNK).applyInArrow(lambda rows: tidy(ask(rows)), "chunk long, shard long, grams array<long>, names array<long>, many array<boolean>")
    classes = settle(asked.groupBy("shard").applyInArrow(
        lambda rows: tidy(classify_runs(rows)), "chunk long, names array<long>, what array<int>"))
    sent = texts.groupBy(CHUNK).cogroup(classes.groupBy("chunk")).applyInArrow(
        lambda rows, answers: tidy(send(rows, answers)), "chunk long, shard long, grams array<long>, names array<long>, firsts array<long>, offsets array<long>, "
              "counts array<long>, data binary")
    spans = settle(sent.groupBy("shard").applyInArrow(
        lambda rows: tidy(sort(rows)), "chunk long, names array<long>, begins array<long>, ends array<long>"))
    settled = classes.selectExpr("chunk", "transform(filter(arrays_zip(names, what), x -> x.what & 1 = 1), x -> x.names) AS names")
    settled = settled.selectExpr("chunk", "names", "transform(names, x -> 0L) AS begins", "transform(names, x -> 65536L) AS ends")
    schema = StructType(docs.schema.fields).add("n_bytes", LongType()).add("kept", BinaryType()).add(
        "removed", ArrayType(ArrayType(LongType())))
    return keyed.groupBy(CHUNK).cogroup(spans.union(settled).groupBy("chunk")).applyInArrow(
        lambda rows, answers: tidy(cut(rows, answers)), schema)
