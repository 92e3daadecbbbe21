"""Jaccard similarity join of documents on word n-grams, with prefix trees.

N-grams have one global order: those in a large share of the documents come
last. Similar sets must share one of their first n-grams, so documents meet
in groups by those. A bit pattern of each set bounds how much two sets of a
group differ at least; what may still be similar is brought together, stored
in a trie of the ordered sets and joined there: overlaps are shared by all
sets below a node, and a subtree whose remaining lengths cannot reach the
similarity is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlake.llm.components import connected_components
from voucherlake.llm.groups import each_group, gathered, in_block_pairs, may_meet, spanning_labels
from voucherlake.llm.storage import TEXT_HASH, keeps_columns, same_row, ship_code, with_text_hash, written
from voucherlake.operators.skew import broadcast_if_small

COMMON_SHARE = 0.001  # n-grams in more than this share of the documents come last in the order
PATTERN_SHARE = 64  # n-grams per 64-bit word of a set's bit pattern, which has a power of two of words
GROUP_BLOCK = 1500
TRIE_BLOCK = 3000
_MEMO_WORDS = 1_000_000
_LAST = np.uint64(1 << 62)  # set in the order key of a common n-gram


class Shingler:
    """Hashes of the word n-grams of texts.

    Words are runs of anything but ASCII white space, A-Z in lower case. A
    text of fewer words has one n-gram, all its words; one without words none.
    """

    def __init__(self, words: int):
        self._n, self._memo = words, {}

    def every(self, text: str | None) -> np.ndarray:
        """One hash per position of the text."""
        words = (text or "").encode().lower().split()
        if len(words) < self._n:
            whole = xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words)) >> 2
            return np.array([whole] if words else [], np.uint64)
        memo = self._memo
        try:
            hashes = [memo[w] for w in words]
        except KeyError:
            if len(memo) > _MEMO_WORDS:
                memo.clear()
            for w in words:
                if w not in memo:
                    memo[w] = xxhash.xxh3_64_intdigest(w)
            hashes = [memo[w] for w in words]
        hashed, size = np.array(hashes, np.uint64), len(words) - self._n + 1
        mixed = np.zeros(size, np.uint64)
        for i in range(self._n):
            mixed = (mixed ^ hashed[i:i + size]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed >> np.uint64(2)

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted hashes of the distinct n-grams."""
        hashes = np.sort(self.every(text))
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) > 1 else hashes


def common_ngrams(docs: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of the n-grams in a large share of the documents.

    An n-gram that is common over all is common among some thousands of
    documents, so tasks report only those. The result is bounded by the
    average text length over COMMON_SHARE, whatever the number of documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for whole in batches:
            for start in range(0, whole.num_rows, 5000):
                texts = whole.column("text").slice(start, 5000)
                hashes = np.concatenate([shingle.every(t.as_py()) for t in texts])
                least = max(4, COMMON_SHARE * len(texts))
                # Counting by a part of the hash first leaves few n-grams to sort.
                part = (hashes >> np.uint64(40)).astype(np.int64)
                hashes, counts = np.unique(hashes[np.bincount(part, minlength=1)[part] >= least], return_counts=True)
                often = counts >= least
                yield pa.RecordBatch.from_arrays([pa.array(hashes[often].astype(np.int64)), pa.array(counts[often])], ["ngram", "n"])

    least = COMMON_SHARE * docs.count()
    found = docs.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return np.sort(np.array([r["ngram"] for r in found.select("ngram").toLocalIterator()], np.uint64))


def ordered(ngrams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The set in the global order, as its sorted order keys."""
    if len(common) and len(ngrams):
        at = np.minimum(np.searchsorted(common, ngrams), len(common) - 1)
        ngrams = np.sort(np.where(common[at] == ngrams, ngrams | _LAST, ngrams))
    return ngrams


def bit_pattern(items: np.ndarray) -> np.ndarray:
    """For each bit whether an odd number of n-grams falls on it; longer for larger sets."""
    bits = 64 << (len(items) // PATTERN_SHARE).bit_length()
    odd = np.bincount((items % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def differing_bits(patterns: list[np.ndarray]) -> np.ndarray:
    """Differing bits of all pairs, the longer pattern folded to the length of the shorter.

    Two sets differ in at least as many n-grams. Pairs of patterns that
    differ more in length than similar sets can are given no difference.
    """
    lengths = np.array([len(p) for p in patterns])
    out = np.zeros((len(patterns), len(patterns)), np.int64)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        bits = np.stack([p if len(p) == length else p[:length] ^ p[length:] for p in (patterns[i] for i in at)])
        own = np.flatnonzero(lengths[at] == length)
        found = np.stack([np.bitwise_count(bits ^ bits[i]).sum(axis=1, dtype=np.int64) for i in own])
        out[np.ix_(at[own], at)] = found
        out[np.ix_(at, at[own])] = found.T
    return out


class Trie:
    """Ordered sets that share their beginnings, with the groups found so far."""

    def __init__(self, percent: int):
        self._percent, self._root, self._parent = percent, [[], {}, [], 0, 1 << 60, None], {}

    def find(self, name: int) -> int:
        root = name
        while self._parent[root] != root:
            root = self._parent[root]
        while self._parent[name] != root:
            self._parent[name], name = root, self._parent[name]
        return root

    def _one_group(self, node: list) -> int | None:
        """The group that all sets at and below the node are known to be in, if it is one."""
        # node: segment, children, names that end here, longest and shortest set, a name of the one group
        if node[5] is None:
            below = [*node[2], *(child[5] for child in node[1].values())]
            if None in below or len({self.find(n) for n in below}) != 1:
                return None
            node[5] = below[0]
        return self.find(node[5])

    def join(self, name: int, items: list[int]) -> None:
        """Link the set with all stored sets it is similar to, skipping those in its group already."""
        self._parent.setdefault(name, name)
        whole, n, p = frozenset(items), len(items), self._percent
        # overlap, n-grams of the path, node; the path's overlap counts for all sets below
        stack = [(0, 0, self._root)]
        while stack:
            overlap, depth, node = stack.pop()
            segment, children, names, longest, shortest, _ = node
            if longest * 100 < p * n or n * 100 < p * shortest:
                continue
            if node is not self._root and self._one_group(node) == self.find(name):
                continue
            overlap += len(whole.intersection(segment))
            depth += len(segment)
            # Even if all that is left of the longest set were shared.
            reachable = min(n, overlap + longest - depth)
            if (100 + p) * reachable < p * (n + shortest):
                continue
            for other in names:
                if (100 + p) * overlap >= p * (n + depth):
                    self._parent[self.find(other)] = self.find(name)
            stack.extend((overlap, depth, child) for child in children.values())

    def add(self, name: int, items: list[int]) -> None:
        """Store a set; nodes are split where it leaves a stored one."""
        self._parent.setdefault(name, name)
        node, at, n, path = self._root, 0, len(items), []
        while True:
            path.append(node)
            node[3], node[4], node[5] = max(node[3], n), min(node[4], n), None
            if at == n:
                node[2].append(name)
                break
            child = node[1].get(items[at])
            if child is None:
                node[1][items[at]] = [items[at:], {}, [name], n, n, name]
                break
            segment, same = child[0], 0
            for a, b in zip(segment, items[at:]):
                if a != b:
                    break
                same += 1
            if same < len(segment):
                lower = [segment[same:], child[1], child[2], child[3], child[4], child[5]]
                child[:] = [segment[:same], {segment[same]: lower}, [], child[3], child[4], None]
            node, at = child, at + same
        for node in reversed(path[1:]):
            self._one_group(node)

    def groups(self) -> Iterator[tuple[int, int]]:
        return ((name, self.find(name)) for name in self._parent)


def similar_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Groups of documents whose n-gram sets are linked by similarity.

    Two documents link when ``100 * intersection >= percent * union`` of
    their sets of ``words``-word n-grams. Returns per row of ``docs``
    ``doc_id``, the text hash, ``n_shingles`` and ``component_id``, the
    least ``doc_id`` reachable by links. Null and empty texts have no
    n-grams and link with nothing.
    """
    spark = docs.sparkSession
    ship_code(spark)
    docs = with_text_hash(docs.select("doc_id", "text"))
    common = spark.sparkContext.broadcast(common_ngrams(docs, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for batch in batches:
            sizes, sets, firsts, patterns = [], [], [], []
            for text in batch.column("text"):
                items = ordered(shingle(text.as_py()), common.value)
                n = len(items)
                sizes.append(n)
                sets.append(xxhash.xxh3_64_intdigest(items.tobytes()) >> 1 if n else None)
                firsts.append(items[:n - (percent * n + 99) // 100 + 1].astype(np.int64) if n else [])
                patterns.append(bit_pattern(items).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column(TEXT_HASH), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.array(firsts, pa.list_(pa.int64())), pa.array(patterns, pa.binary())],
                ["doc_id", TEXT_HASH, "n_shingles", "node", "firsts", "pattern"])

    described = written(docs.mapInArrow(
        describe, f"doc_id long, {TEXT_HASH} long, n_shingles long, node long, firsts array<long>, pattern binary"), "ngram-sets")
    # Equal sets are compared once; the text of one of them stands for all.
    chosen = written(described.filter("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", TEXT_HASH)).alias("s")).select("node", "s.*"), "distinct-ngram-sets")
    one = broadcast_if_small(chosen.withColumnRenamed("node", "_node"))
    sets = described.join(one, same_row(described, one) & (F.col("node") == F.col("_node"))).select(
        "node", "n_shingles", "pattern", "firsts")

    def may_be_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in each_group(batches, "first"):
            sizes, nodes = group.column("n_shingles").to_numpy(), group.column("node").to_numpy()
            differ = differing_bits([np.frombuffer(p, np.uint64) for p in group.column("pattern").to_pylist()])
            close = (100 + percent) * differ <= (100 - percent) * (sizes[:, None] + sizes[None, :])
            close &= percent * np.maximum(sizes[:, None], sizes[None, :]) <= 100 * np.minimum(sizes[:, None], sizes[None, :])
            close &= may_meet(group)
            np.fill_diagonal(close, False)
            if close.any():
                labels = spanning_labels(close)
                moved = labels != np.arange(len(nodes))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[labels[moved]])], ["a", "b"])

    firsts = sets.select("node", F.explode("firsts").alias("first"))
    pairs = gathered(in_block_pairs(firsts, "first", "node", GROUP_BLOCK).join(sets.select("node", "n_shingles", "pattern"), "node"), "first")
    maybe = connected_components(pairs.mapInArrow(may_be_similar, "a long, b long")).select(
        F.col("id").alias("node"), F.col("component").alias("cluster"))
    dealt = written(in_block_pairs(maybe, "cluster", "node", TRIE_BLOCK).join(chosen, "node"), "near-clusters")
    wanted = broadcast_if_small(dealt)
    texts = docs.join(wanted, same_row(docs, wanted)).select("node", "cluster", "block", "first_block", "last_block", "text")

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for group in each_group(batches, "cluster"):
            trie = Trie(percent)
            sets = [(name, ordered(shingle(text), common.value).tolist())
                    for name, text in zip(group.column("node").to_pylist(), group.column("text").to_pylist())]
            for name, items in sorted(sets, key=lambda s: len(s[1])):
                trie.join(name, items)
                trie.add(name, items)
            links = [(a, b) for a, b in trie.groups() if a != b]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    links = gathered(texts, "cluster").mapInArrow(join_tries, "a long, b long")
    groups = connected_components(links)
    named = described.select("doc_id", TEXT_HASH, "n_shingles", "node").join(groups.withColumnRenamed("id", "node"), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    firsts = named.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(firsts, "component", "left").select(
        "doc_id", TEXT_HASH, "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


@keeps_columns
def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Of each group of similar documents the one with the least id, with all columns."""
    found = similar_groups(docs, words, percent).filter("component_id <> doc_id").select("doc_id", TEXT_HASH).distinct()
    found, keyed = broadcast_if_small(written(found, "similar-documents")), with_text_hash(docs)
    kept = keyed.join(found, same_row(keyed, found), "left_anti")
    # Repeated rows of one id are copies of each other too.
    return kept.dropDuplicates(["doc_id", TEXT_HASH]).select(*docs.columns)
