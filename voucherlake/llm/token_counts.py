"""Token counts kept in a cache of content digests.

Counting tokens of the same text with the same tokenizer always gives the
same number, so counts are stored under a digest of the content and a digest
of the tokenizer file. Only contents that the cache lacks are encoded, once
each, and their counts are appended for later runs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlake.llm.storage import ship_code

CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"
# A space next to white space, or the character that stands for a space inside pieces.
_IRREGULAR = re.compile(r" \s|\s |^\s|\s$|▁")
_MEMO_WORDS = 1_000_000


class PieceCounter:
    """Counts sentencepiece tokens, encoding each distinct word once.

    When no piece of the vocabulary continues over a space, no merge crosses
    one either, and the count of a text is the sum over its words. Texts with
    irregular white space are encoded whole.
    """

    def __init__(self, model: bytes):
        import sentencepiece
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        self._by_word = not any("▁" in p.lstrip("▁") for p in pieces) and self._model.encode("a b", out_type=str)[0][0] == "▁"
        self._memo: dict[str, int] = {}

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self._by_word or _IRREGULAR.search(text):
            return len(self._model.encode(text, num_threads=1))
        words, memo = text.split(" "), self._memo
        if len(memo) > _MEMO_WORDS:
            memo.clear()
        new = [w for w in set(words) if w not in memo]
        if new:
            memo.update(zip(new, map(len, self._model.encode(new, num_threads=1))))
        return sum(map(memo.__getitem__, words))


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts, or an empty table when nothing was stored yet."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)
    return spark.read.schema(CACHE_SCHEMA).parquet(path) if exists else spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, model_file: str, cache_path: str) -> DataFrame:
    """Add ``n_tokens`` to every document, by a sentencepiece model.

    ``cache_path`` names the folder of stored counts; it is created on first
    use and shared by later runs. Null texts count as empty (0 tokens).
    Repeated contents are encoded once, and a re-run encodes only new ones.
    """
    spark = docs.sparkSession
    ship_code(spark)
    with open(model_file, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    shared = spark.sparkContext.broadcast(model)  # a vocabulary file: about a megabyte
    content = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            counts = [counter.count(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch.column("content"), pa.array(counts, pa.int64())],
                ["tokenizer", "content", "n_tokens"])

    known = read_cache(spark, cache_path).filter(F.col("tokenizer") == version)
    contents = docs.select(content.alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    misses = contents.join(known, "content", "left_anti").groupBy("content").agg(F.first("text").alias("text"))
    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    # Runs that overlap may both store a count; they store the same one.
    counts = read_cache(spark, cache_path).filter(F.col("tokenizer") == version).groupBy("content").agg(
        F.first("n_tokens").alias("_n_tokens")).withColumnRenamed("content", "_content")
    return (docs.drop("n_tokens").withColumn("_content", content).join(counts, "_content", "left")
            .withColumnRenamed("_n_tokens", "n_tokens").drop("_content"))
