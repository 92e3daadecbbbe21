"""Work on groups of rows inside tasks, with a bound on what a task holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(rows: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Deal groups out so that no task meets more than ``2 * most`` rows of one.

    ``rows`` has a long ``key`` that names a group and a long ``member``.
    Rows that share the key with no other are left out, and of groups with
    the same members only one is kept. A group of more than ``most`` rows is
    cut into blocks by a hash of the member, and a row goes to every pair of
    blocks that its own belongs to; so any two rows of a group still meet.
    Adds ``block`` (the row's own), ``first_block`` and ``last_block`` (the
    pair).
    """
    mark = F.xxhash64(member)
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.bit_xor(mark).alias("_x"), F.sum(F.shiftright(mark, 20)).alias("_s"))
    sizes = sizes.filter("_n > 1").groupBy("_n", "_x", "_s").agg(F.min(key).alias("_key")).select(
        "_key", F.ceil(F.col("_n") / most).cast("int").alias("_blocks"))
    kept = rows.join(sizes, F.col(key) == F.col("_key")).drop("_key").withColumn(
        "block", F.pmod(mark, F.col("_blocks")).cast("int"))
    return kept.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        *rows.columns, "block", F.least("block", "_other").alias("first_block"), F.greatest("block", "_other").alias("last_block"))


def gathered(rows: DataFrame, key: str) -> DataFrame:
    """Bring the block pairs of each group into one partition, group after group."""
    parts = [key, "first_block", "last_block"]
    return rows.repartition(*parts).sortWithinPartitions(*parts)


def each_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The groups of a partition that :func:`gathered` has sorted."""
    held: list[pa.RecordBatch] = []
    last = None

    def marks(batch: pa.RecordBatch) -> np.ndarray:
        return np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (key, "first_block", "last_block")], axis=1)

    for batch in batches:
        if not batch.num_rows:
            continue
        own = marks(batch)
        cuts = [0, *(np.flatnonzero((own[1:] != own[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            name = tuple(own[start])
            if held and name != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = name
    if held:
        yield pa.Table.from_batches(held)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 4000) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (but the last) that hold the groups of :func:`gathered` whole."""
    held, count = [], 0
    for group in each_group(batches, key):
        held.append(group)
        count += group.num_rows
        if count >= rows:
            yield pa.concat_tables(held)
            held, count = [], 0
    if held:
        yield pa.concat_tables(held)


def spanning_labels(linked: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, the least row that each row can reach."""
    labels = np.arange(len(linked))
    while True:
        least = np.minimum(labels, np.where(linked, labels, len(linked)).min(axis=1, initial=len(linked)))
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def may_meet(table: pa.Table) -> np.ndarray:
    """Which rows of a group are to be compared here: those of different blocks, or all if it is one."""
    block = table.column("block").to_numpy()
    one = table.column("first_block")[0].as_py() == table.column("last_block")[0].as_py()
    return np.ones((len(block), len(block)), bool) if one else block[:, None] != block[None, :]
