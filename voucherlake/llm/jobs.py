"""The named corpus jobs, each a function of ``(spark, table_root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlake.llm import (byte_bpe, decontamination, language_model, license_scan, ngram_join, page_text, resampling,
                             secret_scan, token_counts, toxicity, vector_links)
from voucherlake.llm.storage import held_out, read_table, tokenizer_file
from voucherlake.session import checkpoint_root

MAX_TOKENS = 4096


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, learned from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_bpe.round_trip_digests(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_token_counts(spark: SparkSession, root: str, cache_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length.

    Later runs encode only new contents: counts are kept in ``cache_path``, by
    default in the folder that ``spark.checkpoint.dir`` names. Without that
    setting they last as long as the session's own checkpoint folder.
    """
    # The context's checkpoint folder is a new one below the setting for each application.
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir") or checkpoint_root(spark)
    cache_path = cache_path or os.path.join(shared, "token-counts")
    # Bytes are counted before the counts of tokens are joined, so that no text goes through that join.
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), cache_path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and groups of the embeddings; one vector of each group is kept."""
    found = vector_links.link_vectors(read_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return ngram_join.similar_groups(read_table(spark, root, "documents"), words=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate secret of the documents with the forest's decision, under a digest of its text."""
    return secret_scan.scan_secrets(read_table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.sha2("candidate", 256).alias("candidate_sha256"), "probability", "is_secret")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out of the model."""
    docs = read_table(spark, root, "documents")
    out = held_out(F.col("doc_id"), 7, 2)
    model = language_model.train(docs.filter(~out))
    return language_model.score_texts(docs, model).select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in every document, word for word."""
    found = decontamination.find_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Where every document names a common licence, and all licences that it states in any form."""
    found = license_scan.scan_licenses(read_table(spark, root, "documents"))
    common = F.filter("notices", lambda n: n["phrase"].isin(*license_scan.COMMON_NOTICES))
    places, text = F.transform("common", lambda n: n["word"]), lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    stated = F.concat("notices.license", F.flatten("expressions.licenses"))
    return found.withColumn("common", common).select(
        "doc_id", "n_words", F.size("common").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), text(F.col("common.license")).alias("base_labels"),
        text(stated).alias("labels"), "score", F.size(F.col("expressions")).cast("long").alias("n_expressions"),
        # Null without an expression: notices alone do not say what may be chosen.
        F.when(F.size("expressions") > 0, F.forall("expressions", lambda e: e["accepted"])).alias("accepted"))


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark in its words."""
    return resampling.draw_like_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
