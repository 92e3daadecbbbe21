"""Keyed, versioned tables on plain Parquet.

A keyed table is a change log: every write is one *commit*, stored as its
own ``commit_id=<n>`` partition holding the rows it wrote plus tombstones
(``is_deleted``) for keys it removed. Commit ids are supplied by the caller
and increase. Because each commit is a separate partition written with
dynamic partition overwrite, retrying a commit replaces only that commit.

Reads are plain DataFrame plans over that layout:

* snapshot: the latest version of each key, deleted keys dropped;
* as of commit n: the same over ``commit_id <= n``;
* incremental since n: the latest version of keys written by ``commit_id > n``;

and the commit filters are partition filters, so only the needed files are
scanned. A table with many commits can keep full snapshots beside its log; a
snapshot read then starts from the latest one and reads only later commits.
Keys compare null-safely. The design assumes a single writer per table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT = "commit_id"
DELETED = "is_deleted"
SNAPSHOTS = "_snapshots"  # readers of the log skip folders with this underscore


def _keys_equal(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def precombine(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order_by`` values.

    ``order_by`` should end with a unique tie-break column so the choice is
    deterministic. Partial aggregation runs before the shuffle, so a hot key
    never gathers its rows in one task.
    """
    cols = df.columns
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.struct(*order_by)).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a keyed table has been written at ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def _log_schema(data_schema: T.StructType) -> T.StructType:
    fields = [f for f in data_schema.fields if f.name not in (COMMIT, DELETED)]
    return T.StructType(fields + [T.StructField(DELETED, T.BooleanType()),
                                  T.StructField(COMMIT, T.LongType())])


def read_log(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every version of every key, with ``commit_id`` and ``is_deleted``.

    Passing the data ``schema`` fixes the type of ``commit_id`` (a long)
    instead of letting partition discovery guess it.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(_log_schema(schema))
    return reader.parquet(path)


def write_commit(df: DataFrame, path: str, commit_id: int) -> None:
    """Write ``df`` (with ``is_deleted``) as commit ``commit_id``, replacing only it."""
    out = df.withColumn(COMMIT, F.lit(int(commit_id)).cast("long"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(COMMIT).parquet(path))


def write_commits(df: DataFrame, path: str) -> None:
    """Write many commits in one job: ``df`` names each row's ``commit_id`` and ``is_deleted``.

    Every commit in ``df`` is replaced as a whole; others stay.
    """
    (df.repartition(COMMIT).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(COMMIT).parquet(path))


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last version of each key in ``log``, tombstones included."""
    cols = [c for c in log.columns]
    return (log.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.col(COMMIT)).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


def read_snapshot(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType | None = None,
                  as_of: int | None = None) -> DataFrame:
    """Current row of each key (as of commit ``as_of`` inclusive, if given)."""
    log = read_log(spark, path, schema)
    if as_of is not None:
        log = log.filter(F.col(COMMIT) <= F.lit(int(as_of)))
    kept = [n for n in snapshot_commits(spark, path) if as_of is None or n <= as_of]
    if kept:
        start = max(kept)
        whole = spark.read.schema(log.drop(DELETED, COMMIT).schema).parquet(f"{path}/{SNAPSHOTS}/{start}").withColumns(
            {DELETED: F.lit(False), COMMIT: F.lit(start).cast("long")})
        log = log.filter(F.col(COMMIT) > F.lit(start)).unionByName(whole)
    latest = latest_per_key(log, keys)
    return latest.filter(~F.col(DELETED)).drop(DELETED, COMMIT)


def snapshot_commits(spark: SparkSession, path: str) -> list[int]:
    """The commits after which a full snapshot was stored."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{SNAPSHOTS}")
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    whole = [s.getPath() for s in fs.listStatus(folder)
             if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]  # an interrupted write has none
    return sorted(int(p.getName()) for p in whole)


def write_snapshot(spark: SparkSession, path: str, keys: Sequence[str], commit_id: int, schema: T.StructType | None = None) -> None:
    """Store the table's rows as they were after ``commit_id``, for later reads to start from."""
    before = read_snapshot(spark, path, keys, schema, as_of=commit_id - 1).withColumns({DELETED: F.lit(False), COMMIT: F.lit(commit_id - 1).cast("long")})
    commit = read_log(spark, path, schema).filter(F.col(COMMIT) == F.lit(int(commit_id)))
    rows = latest_per_key(before.unionByName(commit), keys).filter(~F.col(DELETED)).drop(DELETED, COMMIT)
    rows.write.mode("overwrite").parquet(f"{path}/{SNAPSHOTS}/{commit_id}")


def read_as_of(spark: SparkSession, path: str, keys: Sequence[str], commit_id: int,
               schema: T.StructType | None = None) -> DataFrame:
    """Time travel: the table as it was after commit ``commit_id``."""
    return read_snapshot(spark, path, keys, schema, as_of=commit_id)


def read_incremental(spark: SparkSession, path: str, keys: Sequence[str], begin: int, end: int | None = None,
                     schema: T.StructType | None = None) -> DataFrame:
    """Latest version of each key written after commit ``begin`` (exclusive).

    Keys whose latest write in the range is a deletion are absent. The bound
    is a partition filter, so earlier commits are never read.
    """
    log = read_log(spark, path, schema).filter(F.col(COMMIT) > F.lit(int(begin)))
    if end is not None:
        log = log.filter(F.col(COMMIT) <= F.lit(int(end)))
    latest = latest_per_key(log, keys)
    return latest.filter(~F.col(DELETED)).drop(DELETED, COMMIT)


def commit_history(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Commits in order: ``commit_id``, ``seq`` (1-based), ``rows_written``.

    The log has one row per commit at most per key, so this is a small
    aggregate; the numbering window runs over that small result only.
    """
    log = read_log(spark, path, schema)
    counts = log.groupBy(COMMIT).agg(F.count(F.lit(1)).alias("rows_written"))
    return counts.withColumn("seq", F.row_number().over(Window.orderBy(COMMIT)).cast("int"))


def incremental_cursor(history_rows: Sequence) -> int:
    """The second-latest commit id; fewer than two commits is an error."""
    ids = sorted(r[COMMIT] for r in history_rows)
    if len(ids) < 2:
        raise ValueError("the table needs at least two commits to name an incremental cursor")
    return ids[-2]


def upsert(df: DataFrame, path: str, keys: Sequence[str], order_by: Sequence[str], commit_id: int,
           delete_missing: bool = False, schema: T.StructType | None = None, snapshot_every: int = 0) -> None:
    """Upsert ``df`` as commit ``commit_id``.

    Rows are first pre-combined to one per key. New keys are inserted and
    existing keys replaced, even by a row with a lower ordering value. With
    ``delete_missing`` every key present before this commit but absent from
    ``df`` gets a tombstone. Tombstones are computed against commits strictly
    before ``commit_id``, so re-running a commit yields the same partition.
    With ``snapshot_every`` a full snapshot is stored after each commit whose id
    is a multiple of it, so that reads never go through more commits than that.
    """
    spark = df.sparkSession
    incoming = precombine(df, keys, order_by).withColumn(DELETED, F.lit(False))
    out = incoming
    if delete_missing and table_exists(spark, path):
        current = read_snapshot(spark, path, keys, schema or df.schema, as_of=commit_id - 1)
        gone = current.join(incoming, _keys_equal(current, incoming, keys), "left_anti")
        out = incoming.unionByName(gone.withColumn(DELETED, F.lit(True)))
    write_commit(out, path, commit_id)
    # Snapshots that hold an earlier version of this commit are stored anew, too.
    due = {n for n in snapshot_commits(spark, path) if n >= commit_id}
    if snapshot_every and commit_id % snapshot_every == 0:
        due.add(commit_id)
    for n in sorted(due):
        write_snapshot(spark, path, keys, n, schema or df.schema)


def overwrite_keyed(df: DataFrame, path: str, keys: Sequence[str], order_by: Sequence[str],
                    commit_id: int) -> None:
    """Replace the whole table, history included, by one pre-combined commit."""
    rows = precombine(df, keys, order_by).withColumn(DELETED, F.lit(False))
    out = rows.withColumn(COMMIT, F.lit(int(commit_id)).cast("long"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(COMMIT).parquet(path)
