"""Importance resampling of documents towards a target collection.

Texts are reduced to counts of hashed n-grams. What is more frequent in the
target than in the documents weighs for a document, what is rarer against it,
and a draw without replacement prefers heavy documents: every document's
weight gets Gumbel noise from a hash of its id, and the highest sums are drawn.

N-grams are counted a batch at a time: the texts are joined with a sentinel
between them, one regular expression finds all words, the sentinels' places
tell each word's text, and n-grams that would cross into the next text are
masked before the rest are counted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlake.llm.storage import ship_code, spaced_words, written
from voucherlake.operators.ordering import dense_index

_WORD = re.compile(rb"[^ ]+")
_SENTINEL = b"\x00"  # no word holds it: it is a space by then
_BATCH_BYTES = 4 << 20


def hashed_ngrams(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and text number and bucket of every n-gram of 1 to ``longest`` words.

    An n-gram's bucket is the CRC-32 of its words, joined by one space, modulo ``buckets``.
    """
    joined = (b" " + _SENTINEL + b" ").join(map(spaced_words, texts))
    words = _WORD.findall(joined)
    ends = np.array([i for i, w in enumerate(words) if w == _SENTINEL] if len(texts) > 1 else [], np.int64)
    place = np.arange(len(words))
    text = np.searchsorted(ends, place)  # a sentinel still belongs to the text before it
    is_word = np.ones(len(words), bool)
    is_word[ends] = False
    found_text, found_bucket = [], []
    for n in range(1, longest + 1):
        starts = len(words) - n + 1
        if starts <= 0:
            break
        grams = words if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(n))))
        hashed = np.fromiter(map(zlib.crc32, grams), np.uint32, starts)
        # Between the first and the last word lies no sentinel when both are of one text.
        inside = is_word[:starts] & is_word[n - 1:] & (text[:starts] == text[n - 1:])
        found_text.append(text[:starts][inside])
        found_bucket.append((hashed[inside] % buckets).astype(np.int64))
    n_words = np.bincount(text[is_word], minlength=len(texts))
    empty = [np.empty(0, np.int64)]
    return n_words, np.concatenate(found_text or empty), np.concatenate(found_bucket or empty)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches cut so that their texts take a few megabytes, or hold one text; null is taken as empty."""
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        start = held = 0
        for i, text in enumerate(texts):
            if i > start and held + len(text) > _BATCH_BYTES:
                yield batch.slice(start, i - start), texts[start:i]
                start, held = i, 0
            held += len(text)
        if texts:
            yield batch.slice(start), texts[start:]


def ngram_counts(docs: DataFrame, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """How many n-grams of all texts fall into each bucket (``bucket``, ``n``).

    Every task adds up its own texts first, so what is shuffled depends on
    ``buckets``, not on the texts. Empty buckets are left out.
    """
    ship_code(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, texts in _pieces(batches):
            total += np.bincount(hashed_ngrams(texts, longest, buckets)[2], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    parts = docs.selectExpr("CAST(text AS BINARY) AS text").mapInArrow(count, "bucket long, n long")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """For each bucket, a thousand times the log ratio of its share in ``target`` to that in ``docs``.

    One is added to every count, so that no share is zero. The result has
    ``buckets`` entries, whatever the size of the tables.
    """
    gains = np.zeros(buckets, np.int64)
    both = (docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
            .join(ngram_counts(docs, longest, buckets).withColumnRenamed("n", "s"), "bucket", "left")
            .join(ngram_counts(target, longest, buckets).withColumnRenamed("n", "t"), "bucket", "left").na.fill(0).toPandas())
    s, t = (both[c].to_numpy(np.float64) for c in ("s", "t"))
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    gains[both["bucket"].to_numpy()] = [math.floor(1000 * math.log(r)) for r in ratio]
    return gains


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
                     buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of them.

    Both tables have ``text``, ``docs`` also ``doc_id``; other columns are
    ignored. Returns every document's ``doc_id``, ``n_words``, ``n_features``
    (its n-grams, repeats counted), ``weight``, ``score`` (the weight with the
    seeded noise) and ``rank``: the place in the draw from 1 on, or null if
    not drawn. Only documents of at least ``min_words`` words take part; ties
    go to the smaller ``doc_id``. Null and empty texts have weight 0. Repeated
    rows are weighed and drawn each on its own. An empty target weighs all
    words by their rarity in the documents.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(bucket_gains(docs, target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _pieces(batches):
            n_words, text, bucket = hashed_ngrams(texts, longest, buckets)
            # Doubles hold these sums exactly: they stay far below 2 ** 53.
            weight = np.bincount(text, shared.value[bucket], len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(np.bincount(text, minlength=len(texts))), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.selectExpr("doc_id", "CAST(text AS BINARY) AS text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = written(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "weighed")

    takes_part = F.col("n_words") >= min_words
    drawn = scored.filter(takes_part).count() * percent // 100
    ranked = dense_index(scored.filter(takes_part).withColumn("_least", -F.col("score")), ["_least", "doc_id"], name="rank")
    ranked = ranked.drop("_least").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.filter(~takes_part).withColumn("rank", F.lit(None).cast("long")))
