"""Perplexity of texts under an interpolated modified Kneser-Ney n-gram model.

Spark counts words and n-grams: tasks count their own part, shuffle the
counts to shards and merge them there, from the longest n-grams down to
single words. The model is stored as sorted hash arrays in the shared folder,
a few files per shard and order, and memory-mapped by the workers that score,
so no worker ever loads it as a whole.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlake.llm.storage import ship_code
from voucherlake.session import job_dir

ORDER = 3  # words per n-gram of the model unless the caller says otherwise
END = b" "  # the end of a text; no word contains a space
_MEMO_WORDS = 1_000_000
_HELD_GRAMS = 8_000_000
_COUNTED = "shard int, keys binary, counts binary"


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and one end."""
    return [*(text or "").encode().lower().split(), END]


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under a name that appears only once it is complete."""
    where, path = fs.FileSystem.from_uri(folder if "://" in folder else os.path.abspath(folder))
    where.create_dir(path, recursive=True)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    with where.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values))
    where.move(part, f"{path}/{name}")


def _load(folder: str, name: str, kind: type) -> np.ndarray:
    """Memory-map an array; one in a remote store is read instead."""
    where, path = fs.FileSystem.from_uri(folder if "://" in folder else os.path.abspath(folder))
    if isinstance(where, fs.LocalFileSystem):
        file = f"{path}/{name}"
        return np.memmap(file, kind, "r") if os.path.getsize(file) else np.zeros(0, kind)
    with where.open_input_file(f"{path}/{name}") as file:
        return np.frombuffer(file.read(), kind)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the keys, and where in it each distinct key starts."""
    order = np.argsort(keys)
    key = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)


def _merge(keys: np.ndarray, counts: np.ndarray, rows: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``rows`` (default: the keys) of the sorted distinct keys, with their summed counts."""
    order, starts = _groups(keys)
    return (keys if rows is None else rows)[order[starts]], np.add.reduceat(counts[order], starts) if len(keys) else counts


def _hashed(grams: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of word ids."""
    out = np.zeros(len(grams), np.uint64)
    for ids in grams.T:
        out = (out ^ out >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) + (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return out


def _ranks(order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the distinct keys of ``_groups`` each key is."""
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.repeat(np.arange(len(starts)), np.diff([*starts, len(order)]))
    return ranks


def _save_counts(folder: str, name: str, keys: np.ndarray, counts: np.ndarray) -> None:
    """Save keys with a row of counts each.

    Most rows are among a few small ones, so each distinct row is stored once
    and the keys have its number, in as few bytes as it needs.
    """
    order, starts = _groups(_hashed(counts))
    _save(folder, f"{name}-keys", keys)
    _save(folder, f"{name}-rows", counts[order[starts]].astype(np.int64))
    _save(folder, f"{name}-numbers", _ranks(order, starts).astype(np.min_scalar_type(len(starts))))


def _blobs(shard: np.ndarray, keys: np.ndarray, counts: np.ndarray, kind: type) -> pa.RecordBatch:
    """One row per shard; ``shard`` is sorted along with the keys."""
    names, starts = np.unique(shard, return_index=True)
    stops = [*starts[1:], len(keys)]
    return pa.RecordBatch.from_arrays(
        [pa.array(names.astype(np.int32)), pa.array([keys[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
         pa.array([counts[a:b].astype(kind).tobytes() for a, b in zip(starts, stops)], pa.binary())], ["shard", "keys", "counts"])


def _by_shard(batches: Iterator[pa.RecordBatch], key_kind: type, count_kind: type) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All keys and counts of each shard of a partition sorted by shard."""
    now, keys, counts = None, [], []
    for batch in batches:
        for shard, key, count in zip(*(batch.column(c).to_pylist() for c in ("shard", "keys", "counts"))):
            if shard != now:
                if now is not None:
                    yield now, np.concatenate(keys), np.concatenate(counts)
                now, keys, counts = shard, [], []
            keys.append(np.frombuffer(key, key_kind))
            counts.append(np.frombuffer(count, count_kind).astype(np.int64))
    if now is not None:
        yield now, np.concatenate(keys), np.concatenate(counts)


def _gram_blobs(grams: np.ndarray, counts: np.ndarray, shards: int, width: int) -> pa.RecordBatch:
    """Distinct n-grams by the shard of their context, in ``width`` bytes per word id."""
    grams, counts = _merge(_hashed(grams), counts, grams)
    shard = _shard_of(_hashed(grams[:, :-1]), shards)
    order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
    ids = np.ascontiguousarray(grams[order], "<u4").view(np.uint8).reshape(*grams.shape, 4)
    return _blobs(shard[order], ids[:, :, :width], counts[order], np.int32)


def _totals(shard: int, numbers: np.ndarray) -> pa.RecordBatch:
    """A row that carries numbers about all n-grams of one length, under a negative shard."""
    return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([numbers.astype(np.int64).tobytes()], pa.binary()),
                                       pa.array([b""], pa.binary())], ["shard", "keys", "counts"])


def _grams_of(ids: np.ndarray, order: int, width: int) -> np.ndarray:
    """The n-grams that ``_gram_blobs`` has packed."""
    wide = np.zeros((len(ids) // (order * width), order, 4), np.uint8)
    wide[:, :, :width] = ids.reshape(-1, order, width)
    return wide.view("<u4")[:, :, 0]


class Vocabulary:
    """Word ids: positions in the sorted hashes of all shards."""

    def __init__(self, folder: str, sizes: list[int]):
        self._folder, self._starts = folder, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self._shards: dict[int, np.ndarray] = {}
        self.size, self._memo = int(self._starts[-1]), {}

    def ids(self, texts: list[list[bytes]]) -> np.ndarray:
        """The ids of all words of the texts in one array; unknown words get ``size``."""
        memo = self._memo
        if len(memo) > _MEMO_WORDS:
            memo.clear()
        new = [w for w in {w for words in texts for w in words} if w not in memo]
        if new:
            hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in new], np.uint64)
            shard, ids = _shard_of(hashes, len(self._starts) - 1), np.full(len(new), self.size)
            for s in np.unique(shard).tolist():
                if s not in self._shards:
                    self._shards[s] = _load(self._folder, f"words-{s}", np.uint64)
                known, at = self._shards[s], np.flatnonzero(shard == s)
                if len(known):
                    found = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
                    same = known[found] == hashes[at]
                    ids[at[same]] = self._starts[s] + found[same]
            memo.update(zip(new, ids.tolist()))
        return np.array([memo[w] for words in texts for w in words], np.int64)


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _windows(vocabulary: Vocabulary, texts: list[list[bytes]], order: int) -> np.ndarray:
    """The ids of each word of the texts, as last column, and of the ``order`` - 1 words before it."""
    ids = vocabulary.ids([[END] * (order - 1) + words for words in texts]).astype(np.uint32)
    begins = np.cumsum([0, *(len(words) + order - 1 for words in texts)])[:-1]
    whole = np.ones(len(ids), bool)
    for i in range(order - 1):
        whole[begins + i] = False
    at = np.flatnonzero(whole)
    return np.stack([ids[at - i] for i in range(order - 1, -1, -1)], axis=1)


def _discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 1, 2 and 3 or more, from the counts of counts."""
    n1, n2, n3, n4 = np.maximum(n.astype(float), 0.5)
    y = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.95, 2.95])


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


@dataclass
class NgramModel:
    """Where a trained model lies, and its few global numbers."""

    folder: str
    order: int
    sizes: list[int]  # vocabulary entries per shard
    tokens: int
    discounts: dict[int, np.ndarray]  # by n-gram length
    pairs: int  # distinct pairs

    @property
    def span(self) -> int:
        """Word ids per shard of continuations."""
        return max(1, -(-sum(self.sizes) // len(self.sizes)))


def train(docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Count the words and n-grams of all ``text``, up to ``order`` words, and store the model.

    A text is read as its words with one end behind them and ``order`` - 1
    before them. Nothing is pruned: the model and what is shuffled grow with
    the texts.
    """
    if order < 2:
        raise ValueError("an n-gram model needs an order of at least 2")
    spark = docs.sparkSession
    ship_code(spark)
    shards, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), job_dir(spark, "ngram-model")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}

        def report() -> pa.RecordBatch:
            hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in counts], np.uint64)
            order = np.argsort(hashes)
            return _blobs(_shard_of(hashes[order], shards), hashes[order], np.array(list(counts.values()), np.int64)[order], np.int64)

        for batch in batches:
            for text in batch.column("text"):
                for word in tokens_of(text.as_py()):
                    counts[word] = counts.get(word, 0) + 1
                if len(counts) > _MEMO_WORDS:
                    yield report()
                    counts.clear()
        if counts:
            yield report()

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, counts in _by_shard(batches, np.uint64, np.int64):
            keys, counts = _merge(keys, counts)
            _save(folder, f"words-{shard}", keys)
            _save(folder, f"counts-{shard}", counts)
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (shard, len(keys), int(counts.sum()))], ["shard", "n", "tokens"])

    deal = lambda counted: counted.repartition(shards, "shard").sortWithinPartitions("shard")
    stored = {r["shard"]: r for r in deal(docs.select("text").mapInArrow(count_words, _COUNTED)).mapInArrow(
        store_words, "shard long, n long, tokens long").collect()}
    sizes = [stored[s]["n"] if s in stored else 0 for s in range(shards)]
    model = NgramModel(folder, order, sizes, sum(r["tokens"] for r in stored.values()), {}, 0)
    span, width = model.span, max(1, -(-sum(sizes).bit_length() // 8))
    end = int(Vocabulary(folder, sizes).ids([[END]])[0]) if stored else 0

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, held, n = Vocabulary(folder, sizes), [], 0

        def report() -> pa.RecordBatch:
            return _gram_blobs(np.concatenate(held), np.ones(n, np.int64), shards, width)

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                held.append(_windows(vocabulary, [tokens_of(t.as_py()) for t in batch.column("text").slice(start, 500)], order))
                n += len(held[-1])
                if n > _HELD_GRAMS:
                    yield report()
                    held, n = [], 0
        if n:
            yield report()

    def store_grams(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Store the n-grams of one length and count the left neighbours of the next shorter ones."""
        def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, ids, counts in _by_shard(batches, np.uint8, np.int32):
                if shard < 0:  # totals of longer n-grams
                    yield _totals(shard, ids.view(np.int64).reshape(-1, 5).sum(axis=0))
                    continue
                grams = _grams_of(ids, length, width)
                grams, counts = _merge(_hashed(grams), counts, grams)
                _save_counts(folder, f"grams-{length}-{shard}", _hashed(grams), counts[:, None])
                contexts = _hashed(grams[:, :-1])
                by_context, starts = _groups(contexts)
                sorted_counts = counts[by_context]
                _save_counts(folder, f"contexts-{length}-{shard}", contexts[by_context[starts]], np.stack([
                    np.add.reduceat(c, starts, dtype=np.int64) for c in (
                        sorted_counts, sorted_counts == 1, sorted_counts == 2, sorted_counts > 2)], axis=1))
                yield _totals(-length, np.array([*_counts_of_counts(counts), len(grams)]))
                if length > 2:
                    # What begins a text has no left neighbour to tell it apart, so its texts count.
                    begins = (grams[:, :2] == end).all(axis=1)
                    yield _gram_blobs(grams[:, 1:], np.where(begins, counts, 1), shards, width)
                else:
                    words, before = np.unique(grams[:, 1].astype(np.uint64), return_counts=True)
                    yield _blobs(words.astype(np.int64) // span, words, before, np.int32)
        return store

    def store_continuations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, counts in _by_shard(batches, np.uint64, np.int32):
            if shard < 0:
                found = keys.view(np.int64).reshape(-1, 5).sum(axis=0)
            else:
                keys, counts = _merge(keys, counts)
                dense = np.zeros(span, np.uint32)
                dense[keys.astype(np.int64) - shard * span] = counts
                _save(folder, f"continuations-{shard}", dense)
                found = np.array(_counts_of_counts(counts))
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), pa.array([found.tolist()], pa.list_(pa.int64()))], ["shard", "n"])

    counted = docs.select("text").mapInArrow(count_grams, _COUNTED)
    for length in range(order, 1, -1):
        counted = deal(counted).mapInArrow(store_grams(length), _COUNTED)
    totals = deal(counted).mapInArrow(store_continuations, "shard long, n array<long>").collect()
    of_length = {-r["shard"]: np.array(r["n"]) for r in totals if r["shard"] < 0}
    model.pairs = int(of_length[2][4]) if 2 in of_length else 0
    model.discounts = {n: _discounts(of_length[n][:4] if n in of_length else np.zeros(4)) for n in range(2, order + 1)}
    model.discounts[1] = _discounts(sum((np.array(r["n"]) for r in totals if r["shard"] >= 0), np.zeros(4, np.int64)))
    return model


class Scorer:
    """Looks a worker's texts up in the memory-mapped model."""

    def __init__(self, model: NgramModel):
        self._model, self._vocabulary = model, Vocabulary(model.folder, model.sizes)
        self._open: dict[tuple[str, int], np.ndarray] = {}
        left = self._continuation_mass()
        self._new_word = left / (self._vocabulary.size + 1)

    def _continuation_mass(self) -> float:
        """Share of the continuation distribution that goes to the uniform one."""
        if not self._model.pairs:
            return 1.0
        kept = 0.0
        for shard in range(len(self._model.sizes)):
            counts = self._array("continuations", shard, np.uint32)
            kept += float((counts - self._discount(counts, self._model.discounts[1])).sum())
        return 1 - kept / self._model.pairs

    @staticmethod
    def _discount(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
        return np.concatenate([[0.0], discounts])[np.minimum(counts, 3)]

    def _array(self, name: str, shard: int, kind: type) -> np.ndarray:
        if (name, shard) not in self._open:
            try:
                self._open[name, shard] = _load(self._model.folder, f"{name}-{shard}", kind)
            except FileNotFoundError:  # no text has reached this shard
                self._open[name, shard] = np.zeros(0, kind)
        return self._open[name, shard]

    @staticmethod
    def _lookup(ids: np.ndarray, shards: np.ndarray, read: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
        order = np.argsort(shards.astype(np.min_scalar_type(int(shards.max(initial=0)))), kind="stable")
        names, starts = np.unique(shards[order], return_index=True)
        parts = [read(shard, ids[at]) for shard, at in zip(names.tolist(), np.split(order, starts[1:]))]
        out = np.zeros((len(ids), *parts[0].shape[1:]) if parts else 0)
        out[order] = np.concatenate(parts) if parts else 0
        return out

    def _stored(self, keys: np.ndarray, shards: np.ndarray, name: str, width: int) -> np.ndarray:
        """The row of counts stored under each key, or zeros."""
        order, starts = _groups(keys)
        first = order[starts]

        def read(shard: int, asked: np.ndarray) -> np.ndarray:
            stored = self._array(f"{name}-{shard}", "keys", np.uint64)
            if not len(stored):
                return np.zeros((len(asked), width))
            found = np.minimum(np.searchsorted(stored, asked), len(stored) - 1)
            numbers = self._array(f"{name}-{shard}", "numbers", np.uint8)
            numbers = numbers.view(f"u{len(numbers) // len(stored)}")[found]
            rows = self._array(f"{name}-{shard}", "rows", np.int64).reshape(-1, width)
            return np.where((stored[found] == asked)[:, None], rows[numbers], 0)

        return self._lookup(keys[first], shards[first], read)[_ranks(order, starts)]

    def chances(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often the last word of each n-gram was counted, and its probability after the others."""
        model, size, span = self._model, self._vocabulary.size, self._model.span
        distinct, at = np.unique(grams[:, -1].astype(np.int64), return_inverse=True)
        known = distinct < size
        shown = distinct[known]
        starts = np.concatenate([[0], np.cumsum(model.sizes)])

        def continuations(shard: int, ids: np.ndarray) -> np.ndarray:
            values = self._array("continuations", shard, np.uint32)
            return values[ids - shard * span] if len(values) else np.zeros(len(ids))

        count, lowest = np.zeros(len(distinct)), np.full(len(distinct), self._new_word)
        count[known] = self._lookup(shown, np.searchsorted(starts, shown, side="right") - 1,
                                    lambda shard, ids: self._array("counts", shard, np.int64)[ids - starts[shard]])
        before = self._lookup(shown, shown // span, continuations).astype(np.int64)
        lowest[known] += (before - self._discount(before, model.discounts[1])) / max(model.pairs, 1)

        chance = lowest[at]
        for length in range(2, model.order + 1):
            part, discounts = grams[:, -length:], model.discounts[length]
            contexts = _hashed(part[:, :-1])
            shards = _shard_of(contexts, len(model.sizes))
            after = self._stored(contexts, shards, f"contexts-{length}", 4)
            seen = self._stored(_hashed(part), shards, f"grams-{length}", 1)[:, 0].astype(np.int64)
            total = np.maximum(after[:, 0], 1)
            spare = np.where(after[:, 0] > 0, after[:, 1:] @ discounts / total, 1.0)
            chance = (seen - self._discount(seen, discounts)) / total + spare * chance
        return count[at], chance

    def score(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, float]]:
        """Tokens, known tokens, add-one unigram score and model score (log10) of each text."""
        words = [tokens_of(t) for t in texts]
        count, chance = self.chances(_windows(self._vocabulary, words, self._model.order))
        logs, base = np.log10(chance), np.log10((count + 1) / (self._model.tokens + self._vocabulary.size + 1))
        lengths = [*map(len, words)]
        begins = np.cumsum([0, *lengths])[:-1]
        return zip(lengths, np.add.reduceat((count > 0).astype(np.int64), begins).tolist(),
                   np.add.reduceat(base, begins).tolist(), np.add.reduceat(logs, begins).tolist())


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` to ``doc_id``.

    Null and empty texts consist of their end only.
    """
    ship_code(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                columns = list(zip(*scorer.score(batch.column("text").to_pylist())))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                                 ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
