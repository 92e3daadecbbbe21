"""Finding benchmark passages in documents by winnowed fingerprints.

A k-gram of words is hashed at every position and the least hash of each run
of ``w`` positions is kept. With ``k + w - 1`` equal to the window length,
any shared run of that many words leaves the same least hash on both sides,
so no contaminated document can be missed. Documents that share a
fingerprint are then compared with the items word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlake.llm.storage import TEXT_HASH, ascii_lower, keeps_columns, same_row, with_text_hash, written
from voucherlake.operators.skew import broadcast_if_small

WINDOW_WORDS = 10
GRAM_WORDS = 6
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, not once per element."""
    return F.transform(F.array(value), use).getItem(0)


def _at_each(size: Column, span: int, use) -> Column:
    """``use(i)`` for every 1-based start of a run of ``span`` elements."""
    none = F.slice(F.transform(F.sequence(F.lit(1), F.lit(1)), use), 1, 0)
    return F.when(size >= span, F.transform(F.sequence(F.lit(1), F.greatest(size - (span - 1), F.lit(1))), use)
                  ).otherwise(none)


def _gram_hashes(words: Column, length: int) -> Column:
    return _at_each(F.size(words), length, lambda i: F.xxhash64(F.slice(words, i, length)))


def winnowed(words: Column, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> Column:
    """Distinct least ``gram``-word hashes over every ``window`` consecutive words."""
    run = window - gram + 1
    return _bound(_gram_hashes(words, gram), lambda g: F.array_distinct(
        _at_each(F.size(g), run, lambda i: F.array_min(F.slice(g, i, run)))))


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Word counts and benchmark overlap of every document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. A window is ``window`` consecutive words of an item, or the
    whole item when it is shorter. Returns per row of ``docs``: ``doc_id``,
    the text hash, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window) and ``item_ids`` (sorted text of the ids of occurring items).
    Null and empty texts have no words; an item without words or id names
    nothing, though its words still count as hit. Empty tables give no hits.
    """
    docs = with_text_hash(docs.select("doc_id", "text"))
    items = (items.select("item_id", words_of(F.col("text")).alias("words"))
             .withColumn("length", F.least(F.size("words"), F.lit(window))).filter("length > 0"))
    short = sorted(r["length"] for r in items.select("length").distinct().collect() if r["length"] < window)

    def prints(words: Column) -> Column:
        return F.concat(winnowed(words, window), *[_gram_hashes(words, n) for n in short])

    item_prints = items.select(F.explode(prints(F.col("words"))).alias("print")).distinct()
    doc_prints = docs.select("doc_id", TEXT_HASH, F.explode(_bound(words_of(F.col("text")), prints)).alias("print"))
    suspects = written(doc_prints.join(broadcast_if_small(item_prints), "print", "left_semi")
                       .select("doc_id", TEXT_HASH).distinct(), "fingerprint-hits")

    def runs(words: Column, length: int) -> Column:
        return _at_each(F.size(words), length, lambda i: F.struct(
            i.alias("start"), F.lit(length).alias("length"), F.concat_ws(" ", F.slice(words, i, length)).alias("run")))

    own_runs = F.coalesce(*[F.when(F.col("length") == n, runs(F.col("words"), n)) for n in [*short, window]])
    item_runs = items.select("item_id", F.explode(own_runs).alias("r")).select("item_id", F.col("r.run").alias("run")).distinct()
    suspects = broadcast_if_small(suspects)
    suspect_runs = (docs.join(suspects, same_row(docs, suspects), "left_semi")
                    .select("doc_id", TEXT_HASH, F.explode(_bound(words_of(F.col("text")), lambda w: F.concat(
                        *[runs(w, n) for n in [*short, window]]))).alias("r"))
                    .select("doc_id", TEXT_HASH, "r.*"))
    hits = suspect_runs.join(broadcast_if_small(item_runs), "run").groupBy("doc_id", TEXT_HASH).agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(a["end"], s["start"]))).alias("n"),
                              F.greatest(a["end"], s["start"] + s["length"]).alias("end")))["n"]
    hits = hits.select("doc_id", TEXT_HASH, covered.alias("n_hit"), "item_ids")
    counts = docs.select("doc_id", TEXT_HASH, F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counts.join(hits, same_row(counts, hits), "left").select(
        counts["doc_id"], counts[TEXT_HASH], "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


@keeps_columns
def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no window of any item, with all their columns."""
    hit = find_overlaps(docs, items, window).filter("n_hit > 0").select("doc_id", TEXT_HASH).distinct()
    keyed = with_text_hash(docs)
    hit = broadcast_if_small(hit)
    return keyed.join(hit, same_row(keyed, hit), "left_anti").select(*docs.columns)
