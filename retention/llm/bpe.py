"""Byte-level BPE encoding and decoding by recursive SQL inside each Spark partition.

A partition's distinct text pieces become token-position rows. A recursive query joins neighbouring
tokens with the merge table and contracts the pair of lowest rank in every piece, until no piece has
a pair left. Decoding joins ids with the vocabulary and concatenates the bytes in order.

Defined results: a null text encodes to an empty list, an empty or null list decodes to no bytes;
rows are independent, so repeated rows, ties and an empty table need no special care. Other columns
pass through unchanged; columns named like the result are replaced.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.storage import tidy
from retention.llm.text import byte_chunks, ranges

#: The split pattern that belongs to the rank files: contractions, letters, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces of up to this many bytes (a place fits 6 bits) are contracted one pair a step; longer ones at every separate
#: occurrence of the pair, so that a run of a hundred thousand equal signs takes few steps.
SHORT_PIECE = 64

#: Pieces remembered between batches of one partition, and tokens of all together; beyond either only pieces stay
#: that several batches held and that are not long.
REMEMBERED, REMEMBERED_TOKENS = 200_000, 2_000_000
#: Text split at once, text whose new pieces are learnt together, and bytes contracted by one statement.
SLICE_BYTES, GROUP_BYTES, STATEMENT_BYTES = 1 << 20, 8 << 20, 300_000

ONE_PAIR_A_STEP = """
WITH RECURSIVE state(step, word, pos, tok, next, id) AS (
  SELECT 0, p.*, m.id
  FROM (SELECT word, pos, tok, lead(tok) OVER (PARTITION BY word ORDER BY pos) AS next FROM pieces) p
  LEFT JOIN merges m ON m.l = p.tok AND m.r = p.next
  UNION ALL
  SELECT s.*, m.id
  FROM (SELECT step + 1 AS step, word, pos,
               CASE WHEN pos = spot THEN pair ELSE tok END::INTEGER AS tok,
               CASE WHEN pos = spot THEN second WHEN after = spot THEN pair
                    ELSE next END::INTEGER AS next
        FROM (SELECT *, best >> 6 AS pair, best & 63 AS spot
              FROM (SELECT *, min((id << 6) + pos) OVER w AS best, lag(pos) OVER w AS before,
                           lead(pos) OVER w AS after, lead(next) OVER w AS second
                    FROM state
                    WINDOW w AS (PARTITION BY word ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
              WHERE best IS NOT NULL)
        WHERE before IS DISTINCT FROM spot) s
  LEFT JOIN merges m ON m.l = s.tok AND m.r = s.next)
SELECT word, tok FROM state JOIN (SELECT word AS w, max(step) AS last FROM state GROUP BY word)
  ON word = w AND step = last
ORDER BY word, pos
"""

#: Keeps only a position's newest row; a token that went into the one before it has none left.
ALL_SUCH_PAIRS_A_STEP = """
WITH RECURSIVE state(word, pos, step, tok) USING KEY (word, pos) AS (
  SELECT word, pos, 0, tok FROM pieces
  UNION
  SELECT word, pos, step + 1, CASE WHEN gone THEN NULL WHEN hit THEN best ELSE tok END::INTEGER
  FROM (SELECT *, coalesce(lag(hit) OVER (PARTITION BY word ORDER BY pos), false) AS gone
        FROM (SELECT *, id IS NOT DISTINCT FROM best AND (tok <> next OR (nth - 1 - coalesce(
                       max(CASE WHEN id IS DISTINCT FROM best THEN nth END)
                         OVER (PARTITION BY word ORDER BY pos ROWS UNBOUNDED PRECEDING), 0)) % 2 = 0) AS hit
              FROM (SELECT *, min(id) OVER (PARTITION BY word) AS best
                    FROM (SELECT s.*, m.id
                          FROM (SELECT *, lead(tok) OVER (PARTITION BY word ORDER BY pos) AS next,
                                       row_number() OVER (PARTITION BY word ORDER BY pos) AS nth
                                FROM state WHERE tok IS NOT NULL) s
                          LEFT JOIN merges m ON m.l = s.tok AND m.r = s.next))
              WHERE best IS NOT NULL)))
SELECT word, tok FROM state WHERE tok IS NOT NULL ORDER BY word, pos
"""

#: Rows are sorted once for all texts; the database's only thread then aggregates them in this order.
DECODE = """
SELECT doc, string_agg(chars, '') AS chars
FROM (SELECT doc, chars FROM ids JOIN vocabulary ON id = tok ORDER BY pos)
GROUP BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file with lines of base64 token and rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def _database():
    # Without a folder to spill to: workers leave nothing on their machine's disk.
    return duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "temp_directory": ""})


def _grams(text: np.ndarray, size: int) -> np.ndarray:
    """A number below 2^24 for every ``size`` consecutive bytes."""
    out = np.zeros(max(0, len(text) - size + 1), np.uint32)
    for i in range(size):
        out = out << np.uint32(8) | text[i:i + len(out)]
    return out if size < 4 else out * np.uint32(0x9E3779B1) >> np.uint32(8)


class _Encoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.split = ranks, regex.compile(SPLIT)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = _database()
        merges = [(a, b, i) for token, i in ranks.items() for k in range(1, len(token))
                  if (a := ranks.get(token[:k])) is not None and (b := ranks.get(token[k:])) is not None]
        left, right, made = (pa.array(x, pa.int32()) for x in zip(*merges)) if merges else [pa.array([], pa.int32())] * 3
        self.db.register("rows", pa.table({"l": left, "r": right, "id": made}))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM rows")
        # Tokens of two and three bytes, and all rows of four bytes in longer ones, as marks by hash.
        self.grams = {size: np.zeros(1 << min(24, 8 * size), bool) for size in (2, 3, 4)}
        for token in ranks:
            if len(token) > 1:
                size = min(len(token), 4)
                self.grams[size][_grams(np.frombuffer(token, np.uint8), size)] = True
        self.known: dict[str, int] = {}
        self.tokens, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.batches = np.zeros(0, np.int64)  # slices in which a piece was seen

    def _forget_rare(self):
        often = (self.batches > 1) & (self.lengths <= SHORT_PIECE)
        place = np.cumsum(often) - 1
        self.known = {piece: int(place[i]) for piece, i in self.known.items() if often[i]}
        self.tokens = self.tokens[ranges(self.starts[often], self.lengths[often])]
        self.lengths = self.lengths[often]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.batches = np.ones(len(self.lengths), np.int64)

    def _contract(self, pieces: list[bytes], sql: str) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces one after the other, and how many each piece has."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.db.register("pieces", pa.table({
            "word": np.repeat(np.arange(len(pieces), dtype=np.int32), lengths),
            "pos": ranges(np.zeros(len(pieces)), lengths).astype(np.int32),
            "tok": self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]}))
        # A single piece of megabytes needs more than the usual room.
        self.db.execute(f"SET memory_limit = '{500 + lengths.sum() // 2_000}MB'")
        found = self.db.execute(sql).fetchnumpy()
        return np.asarray(found["tok"], np.int32), np.bincount(found["word"], minlength=len(pieces))

    def _cut(self, pieces: list[bytes]) -> tuple[list[bytes], np.ndarray]:
        """Cut pieces where no merge can reach across, and tell how many parts each has.

        A token over such a place would show there as a token of two or three bytes or as four bytes of a longer one.
        """
        text = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        joined = np.zeros(len(text) + 3, bool)  # whether a token may hold the byte and the one before it
        for size, known in self.grams.items():
            there = known[_grams(text, size)]
            for place in range(1, size):
                joined[place:place + len(there)] |= there
        joined[ends[:-1]] = False
        joined[0] = False
        starts = np.flatnonzero(~joined[:len(text)])
        data = text.tobytes()
        parts = [data[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(data)])]
        return parts, np.diff(np.searchsorted(starts, ends), prepend=0)

    def _learn(self, pieces: list[str]):
        """Encode pieces that are not known yet; they get the next numbers."""
        raw = [p.encode() for p in pieces]
        tokens = np.array([self.ranks.get(b, -1) for b in raw], np.int32)
        lengths = np.ones(len(raw), np.int64)
        some = np.flatnonzero(tokens < 0)
        if len(some):
            parts, counts = self._cut([raw[i] for i in some])
            codes, parts = pd.factorize(np.array(parts, dtype=object))
            found, sizes = self._contract_all(parts)
            total = np.concatenate([[0], np.cumsum(sizes[codes])])[np.concatenate([[0], np.cumsum(counts)])]
            lengths[some] = np.diff(total)
            own = found[ranges((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
            tokens = np.repeat(tokens, lengths)
            tokens[tokens < 0] = own
        self.starts = np.concatenate([self.starts, len(self.tokens) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.tokens = np.concatenate([self.tokens, tokens])

    def _contract_all(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all parts one after the other, and how many each has."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        order = np.argsort(sizes, kind="stable")
        ends = np.cumsum(sizes[order])
        short = int(np.searchsorted(sizes[order], SHORT_PIECE, side="right"))
        tokens, lengths, at = [], [], 0
        while at < len(order):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + STATEMENT_BYTES)))
            to = min(to, short) if at < short else to
            found = self._contract([parts[i] for i in order[at:to]], ONE_PAIR_A_STEP if at < short else ALL_SUCH_PAIRS_A_STEP)
            tokens.append(found[0])
            lengths.append(found[1])
            at = to
        tokens, lengths = np.concatenate(tokens), np.concatenate(lengths)
        place = np.argsort(order, kind="stable")
        return tokens[ranges((np.cumsum(lengths) - lengths)[place], lengths[place])], lengths[place]

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Token ids of the texts, in slices."""
        if len(self.known) > REMEMBERED or len(self.tokens) > REMEMBERED_TOKENS:
            self._forget_rare()
        numbers, counts, new = [], [], []
        for part in byte_chunks(texts, SLICE_BYTES):
            found = [self.split.findall(t) if t else [] for t in part.to_pylist()]
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            codes, pieces = pd.factorize(np.array([p for f in found for p in f], dtype=object))
            del found
            fresh = [p for p in pieces if p not in self.known]
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
            new += fresh
            own = np.fromiter(map(self.known.__getitem__, pieces), np.int32, len(pieces))
            self.batches = np.concatenate([self.batches, np.zeros(len(fresh), np.int64)])
            self.batches[own] += 1
            numbers.append(own[codes])
        self._learn(new)
        return [self._tokens_of(*some) for some in zip(numbers, counts)]

    def _tokens_of(self, pieces: np.ndarray, counts: np.ndarray) -> pa.Array:
        lengths = self.lengths[pieces]
        tokens = self.tokens[ranges(self.starts[pieces], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens, pa.int32()))


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text, as the rank file's own tokenizer gives them without special tokens."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(shared.value)
        for batch in batches:
            parts = [ids for part in byte_chunks(batch, GROUP_BYTES) for ids in tidy(encoder.encode(part))]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return df.withColumn(ids, encoded(F.col(text)))


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", data: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids of every row stand for."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        db = _database()
        # One character per byte, since SQL concatenates text but not binary values.
        db.register("rows", pa.table({"id": pa.array(shared.value.values(), pa.int32()),
                                      "chars": [t.decode("latin-1") for t in shared.value]}))
        db.execute("CREATE TABLE vocabulary AS SELECT * FROM rows")
        for batch in batches:
            out = []
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                lengths = np.asarray(pc.list_value_length(part).fill_null(0), np.int64)
                db.register("ids", pa.table({"doc": np.repeat(np.arange(len(part), dtype=np.int32), lengths),
                                             "pos": np.arange(lengths.sum(), dtype=np.int32),
                                             "tok": part.flatten()}))
                texts = dict(db.execute(DECODE).fetchall())
                out += [texts.get(i, "").encode("latin-1") for i in range(len(part))]
            yield pa.array(out, pa.binary())

    return df.withColumn(data, decoded(F.col(ids)))
