"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Every vector is projected on many random directions. In each of several
tables it is listed under the directions where it lies outermost, and each
list is sorted by the projected value. A vector collides with those that lie
in a window around it. Pairs that collide in enough tables, and only those,
are verified by their cosine. The number of tables, the window and the count
are calibrated on made-up pairs exactly at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlake.llm.components import connected_components
from voucherlake.llm.groups import gathered, in_block_pairs, whole_groups
from voucherlake.llm.storage import ship_code, written

THRESHOLD = 0.95
RECALL = 0.995
LEAST_COLLISIONS = 2
DIRECTIONS = 128  # per table and level; each side of a direction counts as its own
CELL_LOAD = 8  # vectors per cell to aim for; more vectors take more levels
MOST_TABLES = 64
BLOCK = 1000
MOST_PAIRS = 200_000  # looked at in one go


@lru_cache(maxsize=8)
def _directions(dimension: int, tables: int, levels: int) -> np.ndarray:
    drawn = np.random.default_rng(dimension).standard_normal((dimension, tables * levels * DIRECTIONS))
    return drawn / np.linalg.norm(drawn, axis=0)


def file_vectors(units: np.ndarray, tables: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell and projected value of unit vectors in every table."""
    n, dimension = units.shape
    shown = (units @ _directions(dimension, tables, levels)).reshape(n, tables, levels, DIRECTIONS)
    outermost = np.abs(shown).argmax(axis=3)
    value = np.take_along_axis(shown, outermost[..., None], axis=3)[..., 0]
    sides = outermost * 2 + (value > 0)
    cells = np.full((n, tables), dimension, np.int64)
    for level in range(levels):
        cells = cells * (2 * DIRECTIONS) + sides[:, :, level]
    return cells, value[:, :, 0]


@lru_cache(maxsize=32)
def calibrate(dimension: int, levels: int, threshold: float) -> tuple[int, float]:
    """Tables and window so that pairs at the threshold are found with the wanted recall."""
    if dimension == 1:  # such vectors point the same way or they do not
        return LEAST_COLLISIONS, 1e-6
    rng = np.random.default_rng(1)
    a = rng.standard_normal((1000, dimension))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b = rng.standard_normal(a.shape)
    b -= (a * b).sum(axis=1)[:, None] * a
    b = threshold * a + math.sqrt(1 - threshold ** 2) * b / np.linalg.norm(b, axis=1)[:, None]
    (ca, va), (cb, vb) = file_vectors(a, 8, levels), file_vectors(b, 8, levels)
    same, outside = ca == cb, 0.001
    window = float(np.quantile(np.abs(va - vb)[same], 1 - outside)) if same.any() else 0.0
    p = float((same & (np.abs(va - vb) <= window)).mean())
    for tables in range(LEAST_COLLISIONS, MOST_TABLES + 1):
        missed = sum(math.comb(tables, k) * p ** k * (1 - p) ** (tables - k) for k in range(LEAST_COLLISIONS))
        if missed + outside <= 1 - RECALL:
            return tables, window
    raise ValueError(f"{MOST_TABLES} tables do not find enough of the pairs with a cosine of {threshold}")


def _rows(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values of a list column end to end, where each row starts, and how long it is."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    bounds = lists.offsets.to_numpy()
    return lists.values.to_numpy(zero_copy_only=False), bounds[:-1], np.diff(bounds)


def window_pairs(place: np.ndarray, window: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in the sorted ``place`` that are at most ``window`` apart, some at a time."""
    following = np.searchsorted(place, place + window, side="right") - np.arange(len(place)) - 1
    ends = np.cumsum(following)
    start = 0
    while start < len(place):
        done = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, done + MOST_PAIRS, side="right")), start + 1)
        left = np.repeat(np.arange(start, stop), following[start:stop])
        first = np.repeat(ends[start:stop] - following[start:stop] - done, following[start:stop])
        yield left, left + 1 + np.arange(len(left)) - first
        start = stop


def collide_and_verify(group: pa.Table, tables: int, window: float, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs among the rows of some groups, each pair in the first table where it shares a list."""
    cells, places = (_rows(group.column(c))[0].reshape(-1, tables).T.copy() for c in ("cells", "places"))
    units, starts, sizes = _rows(group.column("unit"))
    names = np.stack([group.column(c).to_numpy() for c in ("cell", "first_block", "last_block")])
    table, block = group.column("table").to_numpy(), group.column("block").to_numpy()
    whole = names[1] == names[2]
    # All lists end to end, farther apart than any window reaches.
    number = np.concatenate([[0], np.cumsum((names[:, 1:] != names[:, :-1]).any(axis=0))])
    laid_out = number * 8.0 + places[table, np.arange(len(table))]
    order = np.argsort(laid_out, kind="stable")
    found = []
    for left, right in window_pairs(laid_out[order], window):
        a, b = order[left], order[right]
        meet = whole[a] | (block[a] != block[b])
        a, b = a[meet], b[meet]
        collisions = np.zeros(len(a), np.int16)
        for t in range(tables):
            same = cells[t, a] == cells[t, b]
            collisions += same & (np.abs(places[t, a] - places[t, b]) <= window)
            new = ~(same & (t < table[a]))
            if not new.all():
                a, b, collisions = a[new], b[new], collisions[new]
        enough = collisions >= LEAST_COLLISIONS
        a, b = a[enough], b[enough]
        for size in np.unique(sizes[a]):
            i, j = (x[sizes[a] == size] for x in (a, b))
            span = np.arange(size)
            near = np.einsum("ij,ij->i", units[starts[i][:, None] + span], units[starts[j][:, None] + span]) >= threshold
            found.append((i[near], j[near]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row.

    ``n_links`` counts the other rows with a cosine of at least the
    threshold, ``component_id`` is the least ``vec_id`` reachable by links.
    Null, zero and non-finite vectors, and vectors of different lengths,
    link with nothing. Equal vectors are compared once, as a class.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    sound = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64(numbers)).alias("node"), numbers.alias("vector"))
    classes = written(rows.filter("node IS NOT NULL").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")), "vector-classes")
    total = classes.count()
    levels = max(1, math.ceil(math.log(max(total / CELL_LOAD, 1)) / math.log(2 * DIRECTIONS)))
    dimension = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    tables, window = calibrate(dimension, levels, threshold)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                values, starts, sizes = _rows(batch.column("vector"))
                units = values.copy()
                cells, places = np.zeros((batch.num_rows, tables), np.int64), np.zeros((batch.num_rows, tables))
                for size in np.unique(sizes):
                    at = np.flatnonzero(sizes == size)
                    own = starts[at][:, None] + np.arange(size)
                    vectors = values[own]
                    vectors /= np.abs(vectors).max(axis=1)[:, None]
                    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
                    cells[at], places[at] = file_vectors(vectors, tables, levels)
                    units[own] = vectors
                even = np.arange(batch.num_rows + 1, dtype=np.int32) * tables
                bounds = np.append(starts, starts[-1] + sizes[-1]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("copies"), pa.ListArray.from_arrays(bounds, units),
                     pa.ListArray.from_arrays(even, cells.ravel()), pa.ListArray.from_arrays(even, places.ravel())],
                    ["node", "copies", "unit", "cells", "places"])

    filed = written(classes.select("node", "copies", "vector").mapInArrow(
        file, "node long, copies long, unit array<double>, cells array<long>, places array<double>"), "filed-vectors")
    # Cell numbers begin with the table: of cells with the same vectors the first table's is kept.
    entries = filed.select("node", F.posexplode("cells").alias("table", "_cell")).withColumn(
        "cell", F.shiftleft(F.col("table").cast("long"), 56) + F.shiftrightunsigned(F.xxhash64("table", "_cell"), 8)).drop("_cell")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches, "cell"):
            a, b = collide_and_verify(groups, tables, window, threshold)
            if len(a):
                nodes, copies = groups.column("node").to_numpy(), groups.column("copies").to_numpy()
                least = np.arange(len(nodes))  # one link for each row to the least one it reaches says as much as all of them
                while (least[a] != least[b]).any():
                    np.minimum.at(least, a, least[b])
                    np.minimum.at(least, b, least[a])
                    least = least[least]
                links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[linked]), pa.array(nodes[least[linked]]), pa.array(links[linked].astype(np.int64))], ["a", "b", "n_links"])

    pairs = gathered(in_block_pairs(entries, "cell", "node", BLOCK).join(filed, "node"), "cell")
    found = written(pairs.mapInArrow(verify, "a long, b long, n_links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.filter("a <> b")).withColumnRenamed("id", "node")
    named = classes.select("node", "copies", "first_id").join(counts, "node", "left").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = named.join(firsts, "component").select("node", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("vec_id", "node").join(result, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
