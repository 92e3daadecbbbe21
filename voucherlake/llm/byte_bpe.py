"""Byte-level BPE encoding and decoding with recursive SQL in each task.

Spark deals the texts out; inside a task DuckDB encodes the distinct words.
A recursive query turns each word into token positions, joins neighbouring
tokens to the merge table and contracts every word's leftmost pair of least
rank, until no word has a pair left. Decoding joins token positions to the
vocabulary and concatenates the bytes in order.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voucherlake.llm.storage import ship_code

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENCODED_SCHEMA = "token_ids array<int>"

# Words of more bytes are merged with a heap: the recursive query keeps every
# intermediate state, which grows with the square of a word's length.
QUERY_BYTES = 128
QUERY_WORDS = 50_000  # words that one query encodes
MEMO_BYTES = 64 << 20  # what a task remembers of words that it has met, about
# The split pattern for texts of Latin-1 characters, whose letters, numbers and
# white space can be listed: the standard library then splits several times faster.
_LETTERS, _NUMBERS, _SPACES = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
_LATIN_SPLIT = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
                          f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+").findall

_ENCODE_SQL = """
WITH RECURSIVE state(word, tokens) AS (
    SELECT word, tokens FROM new_words
    UNION ALL
    SELECT s.word,
           list_concat(list_append(s.tokens[:(b.best & 65535) - 1], (b.best >> 16)::INT), s.tokens[(b.best & 65535) + 2:])
    FROM state s JOIN (
        SELECT word, min((rank << 16) | position) AS best
        FROM (SELECT word, position, (tokens[position]::BIGINT << 32) | tokens[position + 1] AS pair
              FROM (SELECT word, tokens, unnest(range(1, len(tokens))) AS position FROM state))
        JOIN merges USING (pair)
        GROUP BY word) b ON s.word = b.word)
SELECT word, arg_min(tokens, len(tokens)) AS tokens FROM state GROUP BY word ORDER BY word
"""
# The one thread of the database aggregates rows in the order of the subquery.
_DECODE_SQL = """
SELECT string_agg(hex, '') AS hex
FROM (SELECT word, position, hex
      FROM (SELECT word, unnest(tokens) AS token, unnest(range(len(tokens))) AS position FROM coded)
      JOIN vocabulary USING (token) ORDER BY word, position)
GROUP BY word ORDER BY word
"""


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 token, space, rank)."""
    return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines.splitlines() if x)}


class ByteBpe:
    """Encoder and decoder of one task, over an in-memory database."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, memo_bytes: int = MEMO_BYTES):
        import duckdb
        import regex
        self._ranks, self._split = ranks, regex.compile(pattern).findall
        self._latin_split = _LATIN_SPLIT if pattern == SPLIT_PATTERN else self._split
        self._bytes = {i: t for t, i in ranks.items()}
        self._byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        pairs, ids = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    ids.append(rank)
        self._load("merges", {"pair": pa.array(pairs, pa.int64()), "rank": pa.array(ids, pa.int64())})
        self._load("vocabulary", {"token": pa.array(self._bytes, pa.int32()),
                                  "hex": pa.array([t.hex() for t in self._bytes.values()], pa.string())})
        self._packed: dict[str, bytes] = {}  # token ids of a word, four bytes each
        self._written: dict[str, str] = {}  # the same in decimal
        self._decoded: dict[str, bytes] = {}  # what they decode to
        self._held, self._memo_bytes = 0, memo_bytes

    def _load(self, name: str, columns: dict[str, pa.Array]) -> None:
        self._db.register("given", pa.table(columns))
        self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._db.unregister("given")

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges for a very long word, in n log n steps."""
        ids = self._byte_ids[list(word)].tolist()
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        rank_of = lambda i: self._ranks.get(self._bytes[ids[i]] + self._bytes[ids[after[i]]]) if after[i] >= 0 else None
        heap = [(r, i) for i in range(len(ids)) if (r := rank_of(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] is None or rank_of(i) != rank:
                continue
            gone = after[i]
            ids[i], after[i] = rank, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            ids[gone] = None
            for j in (before[i], i):
                if j >= 0 and (r := rank_of(j)) is not None:
                    heapq.heappush(heap, (r, j))
        return [x for x in ids if x is not None]

    def words(self, text: str | None) -> list[str]:
        """The parts of a text that are encoded separately; none for null."""
        if not text:
            return []
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._split(text)
        return self._latin_split(text)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Token ids of each word."""
        known: list[list[int] | None] = []
        pending = []
        for word in words:
            raw = word.encode()
            rank = self._ranks.get(raw)
            known.append([rank] if rank is not None else self._merge_long(raw) if len(raw) > QUERY_BYTES else None)
            if known[-1] is None:
                pending.append(raw)
        parts = [pa.array([k for k in known if k is not None], pa.list_(pa.int32()))]
        for i in range(0, len(pending), QUERY_WORDS):
            part = pending[i:i + QUERY_WORDS]
            ends = np.cumsum([0, *map(len, part)]).astype(np.int32)
            letters = pa.array(self._byte_ids[np.frombuffer(b"".join(part), np.uint8)])
            self._db.register("new_words", pa.table({"word": pa.array(np.arange(len(part), dtype=np.int32)),
                                                     "tokens": pa.ListArray.from_arrays(pa.array(ends), letters)}))
            found = self._db.sql(_ENCODE_SQL).to_arrow_table().column("tokens")
            self._db.unregister("new_words")
            parts += found.cast(pa.list_(pa.int32())).chunks
        # Words settled at once come first in the parts; put all back in the order asked for.
        settled = np.array([k is not None for k in known], bool)
        order = np.empty(len(words), np.int64)
        order[settled], order[~settled] = np.arange(settled.sum()), np.arange(settled.sum(), len(words))
        return pa.concat_arrays(parts).take(pa.array(order))

    def _new_words(self, texts: list[list[str]], memo: dict) -> list[str]:
        """Words that ``memo`` lacks; it is emptied first when it has grown too large."""
        if self._held > self._memo_bytes:
            for held in (self._packed, self._written, self._decoded):
                held.clear()
            self._held = 0
        new = list(set().union(*texts) - memo.keys())
        self._held += 300 * len(new) + 8 * sum(map(len, new))
        return new

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text; null is taken as empty."""
        parts = [self.words(t) for t in texts]
        if new := self._new_words(parts, self._packed):
            coded = self._encode_words(new)
            raw, ends = coded.flatten().to_numpy().tobytes(), (4 * np.cumsum([0, *coded.value_lengths().to_numpy()])).tolist()
            self._packed.update(zip(new, map(raw.__getitem__, map(slice, ends, ends[1:]))))
        ids = [b"".join(map(self._packed.__getitem__, ws)) for ws in parts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def round_trips(self, texts: list[str | None]) -> list[tuple[str, bytes]]:
        """Each text's ids in decimal, joined by one space, and the bytes that the ids decode to."""
        parts = [self.words(t) for t in texts]
        if new := self._new_words(parts, self._written):
            coded = self._encode_words(new)
            self._written.update(zip(new, (" ".join(map(str, ids)) for ids in coded.to_pylist())))
            self._decoded.update(zip(new, self.decode(coded)))
        return [(" ".join(map(self._written.__getitem__, ws)), b"".join(map(self._decoded.__getitem__, ws))) for ws in parts]

    def decode(self, sequences: pa.ListArray) -> list[bytes]:
        """The bytes of each sequence of one or more ids, by an ordered aggregation."""
        self._db.register("coded", pa.table({"word": pa.array(np.arange(len(sequences))), "tokens": sequences}))
        found = self._db.sql(_DECODE_SQL).to_arrow_table().column("hex").to_pylist()
        self._db.unregister("coded")
        return list(map(bytes.fromhex, found))


_coders: dict[str, ByteBpe] = {}


def _coder(key: str, lines: bytes) -> ByteBpe:
    """The coder of this worker process, kept while the vocabulary stays the same."""
    if key not in _coders:
        _coders.clear()
        _coders[key] = ByteBpe(read_ranks(lines))
    return _coders[key]


def _slices(batches: Iterator[pa.RecordBatch], texts_at_once: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, texts_at_once):
            yield batch.slice(i, texts_at_once)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Every document's ``doc_id`` with its ``token_ids`` and ``n_tokens``.

    Null and empty texts have no tokens. Repeated rows are encoded alike.
    """
    ship_code(docs.sparkSession)
    with open(rank_file, "rb") as f:
        lines = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(lines)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Built for each task and gone with it: worker processes live on, and later stages need their memory.
        coder = ByteBpe(read_ranks(shared.value), memo_bytes=MEMO_BYTES // 2)
        for batch in _slices(batches):
            ids = coder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, ids.value_lengths().cast(pa.int64())],
                ["doc_id", "token_ids", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>, n_tokens long")


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """SHA-256 of every document's token ids and of the bytes they decode to.

    Ids are written in decimal, joined by one space. The bytes come from the
    ids alone; those of a word are decoded once.
    """
    ship_code(docs.sparkSession)
    with open(rank_file, "rb") as f:
        lines = f.read()
    key, shared = hashlib.sha256(lines).hexdigest(), docs.sparkSession.sparkContext.broadcast(lines)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(key, shared.value)
        for batch in _slices(batches):
            found = coder.round_trips(batch.column("text").to_pylist())
            lengths = [ids.count(" ") + 1 if ids else 0 for ids, _ in found]
            ids, texts = ([hashlib.sha256(x).hexdigest() for x in xs] for xs in ([f[0].encode() for f in found], [f[1] for f in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
