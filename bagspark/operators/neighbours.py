"""Nearest neighbours of vectors by a join that compares whole cells at once.

The points are cut into cells around pivots.  Each query is first compared with
its own cell, which bounds how far its k-th neighbour can be.  The planes
between pivots and the cells' radii then rule out the cells that are too far,
and only the others are compared.  A cell's points and the queries that visit
it meet in tasks of bounded size, as two matrices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bagspark.functions.hashing import seeded_hash
from bagspark.session import work_path

#: Slack for rounding when distances are compared with bounds.
SLACK = 1e-9
#: Most points, and about the most queries, that meet in one task.
PART_ROWS = 50_000
#: Distances that a task holds at once.
BLOCK = 1_000_000


def distance(a: str | Column, b: str | Column) -> Column:
    """Euclidean distance of two arrays of equal length."""
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v))


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((vectors - c) ** 2).sum(axis=1) for c in centres], axis=1))


def _place(rows: DataFrame, key: str, vector: str, centres: np.ndarray) -> DataFrame:
    """``key`` and ``vector`` with the ``cell`` of the nearest centre and the distance to it, ``away``."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                away = _distances(_matrix(batch.column(1), batch.num_rows), centres)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(away.argmin(axis=1), pa.int32()), pa.array(away.min(axis=1))], [key, vector, "cell", "away"])
    fields = rows.select(key, vector).schema.add("cell", "integer").add("away", "double")
    return rows.select(key, vector).mapInArrow(run, fields)


def _closest(queries: np.ndarray, points: np.ndarray, own: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's first ``k`` points within its bound, by distance and then place: query, point and distance, in that order.

    ``own`` is the place of the query itself among the points, or -1.  One
    product of matrices gives rough squared distances; what may belong to the
    first ``k`` by these is measured again.
    """
    middle, n = points.mean(axis=0), len(points)
    left, right = queries - middle, points - middle
    lengths, squares = (left * left).sum(axis=1), (right * right).sum(axis=1)
    kind = np.float32 if lengths.max() + squares.max() < 1e30 else np.float64
    error = 4 * (points.shape[1] + 2) * np.finfo(kind).eps * (lengths + squares.max())
    left, right = np.column_stack([left, np.ones(len(left))]).astype(kind), np.column_stack([-2 * right, squares]).astype(kind).T
    some = min(n, max(k + 1, int((20 * k * n) ** 0.5)))
    step, found = max(1, BLOCK // n), []
    for i in range(0, len(queries), step):
        block, slack = queries[i:i + step], error[i:i + step]
        d = left[i:i + step] @ right  # less the query's own square
        mine = np.flatnonzero(own[i:i + step] >= 0)
        d[mine, own[i:i + step][mine]] = np.inf
        limit = np.minimum((bounds[i:i + step] + SLACK) ** 2 - lengths[i:i + step] + slack, np.finfo(kind).max)
        free = np.flatnonzero(np.isinf(bounds[i:i + step]))
        if len(free) and some > k:  # the k-th of a part bounds the k-th of all
            limit[free] = np.partition(d[free, :some], k - 1, axis=1)[:, k - 1] + 2 * slack[free]
        row, place = np.divmod(np.flatnonzero(d <= limit[:, None]), n)
        wide = np.flatnonzero(np.bincount(row, minlength=len(block)) > 20 * k + 200)
        if len(wide) and n > k + 1:
            limit[wide] = np.minimum(limit[wide], np.partition(d[wide], k - 1, axis=1)[:, k - 1] + 2 * slack[wide])
            row, place = np.divmod(np.flatnonzero(d <= limit[:, None]), n)
        true = np.concatenate([np.sqrt(((block[row[j:j + 100_000]] - points[place[j:j + 100_000]]) ** 2).sum(axis=1)) for j in range(0, len(row), 100_000)] or [np.zeros(0)])
        order = np.lexsort((place, true, row))
        row, place, true = row[order], place[order], true[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[first] + i, place[first], true[first]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _meet(asked: DataFrame, placed: DataFrame, key: str, vector: str, k: int, more=None, fields: str = "") -> DataFrame:
    """Compare ``asked`` (``key``, ``vector``, ``bound``, ``unit``) with the points of the same ``unit``.

    Returns ``key``, its ``near`` points and their distances, ``far``.  ``more``
    adds the columns ``fields`` from the queries' table and their new bounds.
    """
    loads = {r["unit"]: -(-r["count"] // PART_ROWS) for r in asked.groupBy("unit").count().collect()}
    parts = F.get(F.lit([loads.get(u, 0) for u in range(max(loads, default=0) + 1)]), F.col("unit"))
    dealt = asked.withColumn("part", F.pmod(F.xxhash64(key), parts).cast("int"))
    copies = placed.where(parts > 0).withColumn("part", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))

    def task(queries: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by("neighbour")  # the smaller id comes first on ties
        ids, n = points.column("neighbour").combine_chunks(), queries.num_rows
        bounds, names = queries.column("bound").to_numpy(), queries.column(key)
        if not n or not len(ids):
            row, place, far = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        else:
            own = pc.fill_null(pc.index_in(names, ids), -1).to_numpy()
            row, place, far = _closest(_matrix(queries.column(vector), n), _matrix(points.column("point"), len(ids)), own, bounds, k)
        offsets = pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32())
        columns = {key: names, "near": pa.ListArray.from_arrays(offsets, ids.take(pa.array(place))), "far": pa.ListArray.from_arrays(offsets, pa.array(far))}
        if more:
            last = np.full(n, np.inf)
            full = np.flatnonzero(np.diff(offsets.to_numpy()) == k)
            last[full] = far[offsets.to_numpy()[full + 1] - 1]
            return pa.table(columns | more(queries, last))
        found = pa.table(columns)
        return found.filter(pc.greater(pc.list_value_length(found.column("near")), 0))

    kind, name = asked.schema[key].dataType.simpleString(), placed.schema["neighbour"].dataType.simpleString()
    return dealt.groupBy("unit", "part").cogroup(copies.groupBy("unit", "part")).applyInArrow(task, f"{key} {kind}, near array<{name}>, far array<double>{fields}")


def nearest(queries: DataFrame, points: DataFrame, k: int, key: str = "bag_id", vector: str = "scaled", pivots: int = 64, seed: int = 42, stretch: float = 1.0) -> DataFrame:
    """The ``k`` points nearest to each query, or all if there are fewer: ``key``, ``rank`` from 1, ``neighbour``, ``distance``.

    Both tables have a unique ``key`` and ``vector``; a point is no neighbour
    of the query with its own key.  Ties go to the smaller key.  No nearer point
    is missed, unless ``stretch`` is over 1: then cells count as so many times
    farther than they may be.  ``pivots`` points, drawn by a hash, are the
    centres of cells.
    """
    drawn = points.orderBy(seeded_hash(seed, "pivots", key), key).select(vector).limit(pivots).collect()
    if not drawn:
        return queries.select(key, F.lit(0).alias("rank"), F.col(key).alias("neighbour"), F.lit(0.0).alias("distance")).limit(0)
    centres = np.array([r[0] for r in drawn], dtype=np.float64)
    folder = work_path(points.sparkSession, "nearest")
    _place(points, key, vector, centres).select(F.col(key).alias("neighbour"), F.col(vector).alias("point"), "cell", "away").write.parquet(f"{folder}/points")
    placed = points.sparkSession.read.parquet(f"{folder}/points")
    cells = sorted((r["cell"], -(-r["n"] // PART_ROWS), r["radius"]) for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect())
    # A cell of very many points is several units, each with an even share of them.
    first, parts, radius = np.zeros(len(centres), int), np.ones(len(centres), int), np.full(len(centres), -np.inf)
    for cell, n, reach in cells:
        parts[cell], radius[cell] = n, reach
    first[1:] = np.cumsum(parts)[:-1]
    unit = lambda id: (F.get(F.lit(first.tolist()), F.col("cell")) + F.pmod(F.xxhash64(id), F.get(F.lit(parts.tolist()), F.col("cell")))).cast("int").alias("unit")
    placed = placed.select("neighbour", "point", unit("neighbour"))
    asked = _place(queries, key, vector, centres).select(key, vector, F.lit(float("inf")).alias("bound"), unit(key))
    gaps = _distances(centres, centres)

    def visits(table: pa.Table, bounds: np.ndarray) -> dict:
        """The other units that may hold nearer points than those found."""
        away, done = _distances(_matrix(table.column(vector), table.num_rows), centres), table.column("unit").to_numpy()
        home = away.argmin(axis=1)
        apart = gaps[home]
        least = np.where(apart > 1e-6, (away ** 2 - away.min(axis=1)[:, None] ** 2) / (2 * np.maximum(apart, 1e-6)), 0)
        least = np.maximum(least, away - radius)  # infinite for a cell without points
        near = np.repeat(stretch * least <= bounds[:, None] + SLACK, parts, axis=1) & np.repeat(np.isfinite(radius), parts)
        near[np.arange(len(done)), done] = False
        row, units = np.nonzero(near)
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(done) + 1)), pa.int32()), pa.array(units, pa.int32()))
        return {vector: table.column(vector), "bound": bounds, "units": lists}

    kind = queries.schema[vector].dataType.simpleString()
    _meet(asked, placed, key, vector, k, visits, f", {vector} {kind}, bound double, units array<int>").write.parquet(f"{folder}/own")
    own = points.sparkSession.read.parquet(f"{folder}/own")
    others = _meet(own.select(key, vector, "bound", F.explode("units").alias("unit")), placed, key, vector, k)
    lists = own.select(key, "near", "far").union(others).groupBy(key).agg(F.flatten(F.collect_list(F.arrays_zip(F.col("far").alias("distance"), F.col("near").alias("neighbour")))).alias("found"))
    best = lists.select(key, F.posexplode(F.slice(F.array_sort("found"), 1, k)).alias("place", "one"))
    return best.select(key, (F.col("place") + 1).alias("rank"), "one.neighbour", "one.distance")


def neighbour_graph(rows: DataFrame, k: int = 20, key: str = "image_id", vector: str = "embedding", cell_size: int = 1000, stretch: float = 2.0, seed: int = 42) -> DataFrame:
    """About the ``k`` nearest rows of each row: ``key``, ``rank`` from 1, ``neighbour`` and the true ``distance``.

    ``rows`` has a unique ``key`` and vectors of equal length.  Cells hold
    ``cell_size`` rows on average, or more once there are 64.  Those are left
    out that only neighbours in few directions could reach: a smaller
    ``stretch`` finds more of the true neighbours, and 1 all.
    """
    return nearest(rows, rows, k, key, vector, pivots=max(1, min(64, rows.count() // cell_size)), seed=seed, stretch=stretch)
