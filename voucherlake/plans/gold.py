"""The gold ranking table: refreshes, replays and its snapshot, incremental
and time-travel reads.

The gold table is keyed by (new_category, domain), compared null-safely,
and each refresh is one commit holding the current leaders plus tombstones
for keys that left them (see ``operators.keyed``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voucherlake.operators import keyed, ranking
from voucherlake.schemas import GOLD_COLUMNS
from voucherlake.session import job_dir
from voucherlake.sources.tables import read_input

GOLD_KEYS = ["new_category", "domain"]
GOLD_SCHEMA = T.StructType([
    T.StructField("new_category", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("access_count", T.LongType()),
    T.StructField("rank", T.IntegerType()),
])
COUNT_SCHEMA = T.StructType(GOLD_SCHEMA.fields[:3])

_EPOCH = dt.date(1970, 1, 1)


def day_commit(day: dt.date) -> int:
    """Commit id of a daily refresh: the day's number since 1970-01-01."""
    return (day - _EPOCH).days


def commit_day(commit_id: int) -> dt.date:
    """Inverse of :func:`day_commit`."""
    return _EPOCH + dt.timedelta(days=int(commit_id))


def refresh_top_domains_commit(log: DataFrame, path: str, commit_id: int, k: int = 5,
                               keys: list[str] | None = None, delete_missing: bool = True) -> None:
    """Recount the whole log and upsert the leaders into the gold table.

    With ``keys=["domain"]`` the table keeps one row per domain, as a
    domain-keyed store would; rows with a null domain are then excluded.
    """
    keys = keys or GOLD_KEYS
    top = ranking.top_domains_by_category(log, k).select(*GOLD_COLUMNS)
    if keys == ["domain"]:
        top = ranking.one_row_per_domain(top)
    keyed.upsert(top, path, keys, ["access_count"], commit_id, delete_missing=delete_missing, schema=GOLD_SCHEMA)


def refresh_top_domains(spark: SparkSession, root: str, table: str | None = None, commit_id: int = 1) -> DataFrame:
    """Refresh the gold table from the whole voucher log; its snapshot afterwards.

    ``table`` is the folder of a gold table (default: a new one). A repeated
    ``commit_id`` replaces that commit; pairs that led before and lead no
    longer are deleted.
    """
    path = table or os.path.join(job_dir(spark, "gold"), "top_domains")
    log = read_input(spark, root, "voucher_log")
    refresh_top_domains_commit(log, path, commit_id)
    return keyed.read_snapshot(spark, path, GOLD_KEYS, GOLD_SCHEMA)


def top_domains_report(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The first ``n`` gold rows by category, rank and domain (nulls first)."""
    gold = refresh_top_domains(spark, root)
    order = [F.col("new_category").asc_nulls_first(), F.col("rank").asc(), F.col("domain").asc_nulls_first()]
    top = gold.orderBy(*order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "pos", *GOLD_COLUMNS)


# ----------------------------------------------------------------- daily replay

def daily_leader_changes(log: DataFrame, k: int = 5) -> tuple[DataFrame, int, int]:
    """Every daily commit of a replayed refresh, computed in one plan.

    Returns (rows, first_day, last_day) where ``rows`` holds, per commit day,
    the leaders over all vouchers created up to the end of that day and a
    tombstone for each key that led the day before but not that day. The
    counts are cumulative sums of per-day counts over each pair's days, so
    the log is scanned once however many days are replayed.
    """
    daily = log.groupBy(F.unix_date(F.to_date("created_at")).alias("day"), *GOLD_KEYS).agg(
        F.count(F.lit(1)).alias("n"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return daily.limit(0), 0, -1
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    first = daily.groupBy(*GOLD_KEYS).agg(F.min("day").alias("first_day"))
    dense = first.select(*GOLD_KEYS, F.explode(F.sequence(F.col("first_day"), F.lit(hi))).alias("day"),
                         F.lit(0).cast("long").alias("n"))
    filled = dense.unionByName(daily).groupBy("day", *GOLD_KEYS).agg(F.sum("n").alias("n"))
    per_pair = Window.partitionBy(*GOLD_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = filled.withColumn("access_count", F.sum("n").over(per_pair).cast("long"))
    leaders = (cum.withColumn("rank", F.rank().over(
        Window.partitionBy("day", "new_category").orderBy(F.col("access_count").desc())).cast("int"))
        .filter(F.col("rank") <= k))
    nxt = F.lead("day").over(Window.partitionBy(*GOLD_KEYS).orderBy("day"))
    gone = (leaders.withColumn("_next", nxt)
            .filter((F.col("day") < hi) & (F.col("_next").isNull() | (F.col("_next") != F.col("day") + 1)))
            .select((F.col("day") + 1).alias("day"), *GOLD_KEYS,
                    F.lit(None).cast("long").alias("access_count"), F.lit(None).cast("int").alias("rank"),
                    F.lit(True).alias(keyed.DELETED)))
    rows = leaders.select("day", *GOLD_COLUMNS, F.lit(False).alias(keyed.DELETED)).unionByName(gone)
    return rows, lo, hi


def replay_daily_refresh(spark: SparkSession, log: DataFrame, path: str, k: int = 5,
                         attempts: int = 3) -> list[int]:
    """Write one gold commit per day, in day order; returns the commit ids.

    The day rows are computed once and staged partitioned by day, so each
    commit reads only its own day. A failed day is retried before any later
    day is written; a retry replaces only that day's commit.
    """
    rows, lo, hi = daily_leader_changes(log, k)
    stage = path.rstrip("/") + "_staged"
    rows.write.mode("overwrite").partitionBy("day").parquet(stage)
    staged_schema = T.StructType(GOLD_SCHEMA.fields + [T.StructField(keyed.DELETED, T.BooleanType()),
                                                      T.StructField("day", T.LongType())])
    staged = spark.read.schema(staged_schema).parquet(stage)
    commits = list(range(lo, hi + 1))
    for day in commits:
        for attempt in range(attempts):
            try:
                keyed.write_commit(staged.filter(F.col("day") == day).drop("day"), path, day)
                break
            except Exception:
                if attempt == attempts - 1:
                    raise
    return commits


def daily_gold_table(spark: SparkSession, root: str) -> str:
    """A new gold table with one commit per day of the log under ``root``; its path.

    The commits equal those of :func:`replay_daily_refresh` but are written in
    one job. Use that function where a day must be stored before the next starts.
    """
    path = os.path.join(job_dir(spark, "daily_gold"), "top_domains")
    rows, _, _ = daily_leader_changes(read_input(spark, root, "voucher_log"))
    keyed.write_commits(rows.withColumn(keyed.COMMIT, F.col("day").cast("long")).drop("day"), path)
    return path


def all_snapshots(spark: SparkSession, path: str, commits: list[int]) -> DataFrame:
    """The snapshot as of every commit in ``commits``, with ``commit_id``.

    Each version of a key is valid from its commit up to the key's next
    version; the versions window runs per key, so no task holds more than
    one key's history.
    """
    log = keyed.read_log(spark, path, GOLD_SCHEMA)
    nxt = F.lead(keyed.COMMIT).over(Window.partitionBy(*GOLD_KEYS).orderBy(keyed.COMMIT))
    versions = log.withColumn("_next", nxt).filter(~F.col(keyed.DELETED))
    all_commits = F.array(*[F.lit(int(c)).cast("long") for c in commits])
    valid = F.filter(all_commits, lambda c: (c >= F.col(keyed.COMMIT))
                     & (F.col("_next").isNull() | (c < F.col("_next"))))
    return versions.select(F.explode(valid).alias("as_of"), *GOLD_COLUMNS)


def daily_top_domains_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Leaders as of each day of the log, from a day-by-day gold replay."""
    path = os.path.join(job_dir(spark, "daily_gold"), "top_domains")
    replay_daily_refresh(spark, read_input(spark, root, "voucher_log"), path)
    commits = [r[keyed.COMMIT] for r in keyed.commit_history(spark, path, GOLD_SCHEMA).collect()]
    snaps = all_snapshots(spark, path, sorted(commits))
    return snaps.select(F.date_from_unix_date(F.col("as_of").cast("int")).alias("commit_day"), *GOLD_COLUMNS)


def gold_snapshot(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Current row of each gold key.

    This and the other reads take the path of a gold ``table``; without one
    they first build the daily history of the voucher log under ``root``.
    """
    return keyed.read_snapshot(spark, table or daily_gold_table(spark, root), GOLD_KEYS, GOLD_SCHEMA)


def _history(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    hist = keyed.commit_history(spark, path, GOLD_SCHEMA)
    cursor = keyed.incremental_cursor(hist.select(keyed.COMMIT).collect())
    return hist, cursor


def gold_commit_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The gold commits in order, with rows written and the incremental cursor."""
    hist, cursor = _history(spark, table or daily_gold_table(spark, root))
    return hist.select(F.date_from_unix_date(F.col(keyed.COMMIT).cast("int")).alias("commit_day"), "seq",
                       F.col("rows_written").cast("long").alias("rows_written"),
                       (F.col(keyed.COMMIT) == F.lit(cursor)).alias("is_cursor"))


def gold_changes_since(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Keys written after the cursor commit (the second-latest), latest version each."""
    return read_changes(spark, table or daily_gold_table(spark, root))


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Keys of the gold table at ``path`` written after its cursor commit."""
    _, cursor = _history(spark, path)
    return keyed.read_incremental(spark, path, GOLD_KEYS, cursor, schema=GOLD_SCHEMA)


def gold_as_of(spark: SparkSession, root: str, day: dt.date = dt.date(2026, 10, 1),
               table: str | None = None) -> DataFrame:
    """The gold table as it was after the commit of ``day``."""
    return keyed.read_as_of(spark, table or daily_gold_table(spark, root), GOLD_KEYS, day_commit(day), GOLD_SCHEMA)


def full_vs_incremental_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of a full snapshot read and of the incremental read since the cursor."""
    path = daily_gold_table(spark, root)
    full = keyed.read_snapshot(spark, path, GOLD_KEYS, GOLD_SCHEMA).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("full").alias("read"), "rows")
    inc = read_changes(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("incremental").alias("read"), "rows")
    return full.unionByName(inc)


# ----------------------------------------------------------------- incremental refresh

def fold_new_vouchers(counts: DataFrame, new_vouchers: DataFrame) -> DataFrame:
    """Stored per-pair counts plus the counts of ``new_vouchers`` (all pairs kept)."""
    delta = ranking.domain_access_counts(new_vouchers)
    return counts.unionByName(delta).groupBy(*GOLD_KEYS).agg(F.sum("access_count").cast("long").alias("access_count"))


def refresh_top_domains_incremental(spark: SparkSession, root: str,
                                    cut: dt.datetime = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc),
                                    k: int = 5) -> DataFrame:
    """Fold only vouchers created at or after ``cut`` into stored counts and re-rank.

    Counts of every pair (not only leaders) are kept in a keyed counts table,
    because a pair outside the top can overtake a leader. The update reads
    log rows at or after ``cut`` only (a pushed-down filter), writes the
    changed counts as one commit and the new leaders as one gold commit.
    """
    base = job_dir(spark, "incremental_gold")
    counts_path, gold_path = os.path.join(base, "pair_counts"), os.path.join(base, "top_domains")
    log = read_input(spark, root, "voucher_log")
    cut_lit = F.lit(cut).cast("timestamp")
    before = ranking.domain_access_counts(log.filter(F.col("created_at") < cut_lit))
    keyed.upsert(before, counts_path, GOLD_KEYS, ["access_count"], 1, schema=COUNT_SCHEMA)
    stored = keyed.read_snapshot(spark, counts_path, GOLD_KEYS, COUNT_SCHEMA)
    new_rows = log.filter(F.col("created_at") >= cut_lit)
    touched = ranking.domain_access_counts(new_rows).select(*GOLD_KEYS)
    folded = fold_new_vouchers(stored, new_rows)
    changed = folded.join(touched, [folded[c].eqNullSafe(touched[c]) for c in GOLD_KEYS], "left_semi")
    keyed.upsert(changed, counts_path, GOLD_KEYS, ["access_count"], 2, schema=COUNT_SCHEMA)
    current = keyed.read_snapshot(spark, counts_path, GOLD_KEYS, COUNT_SCHEMA)
    leaders = ranking.top_k_with_ties(current, k).select(*GOLD_COLUMNS)
    keyed.upsert(leaders, gold_path, GOLD_KEYS, ["access_count"], 2, delete_missing=True, schema=GOLD_SCHEMA)
    return keyed.read_snapshot(spark, gold_path, GOLD_KEYS, GOLD_SCHEMA)
