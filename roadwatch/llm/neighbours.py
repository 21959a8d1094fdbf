"""Nearest neighbours of vectors by few random projections and a kd-tree over them.

Eight projections with normally distributed weights turn a distance d into a projected
one whose square, divided by that of d, follows the chi-square distribution with eight
degrees of freedom, whatever the vectors.  So the projections are searched instead:
outwards from the query, measuring true distances on the way.  Once the next projected
distance is so large that a vector nearer than the k-th found would have turned up before
with probability ``sure``, the search stops.

A kd-tree over the projections, its planes fitted on at most 20,000 vectors, deals all
vectors to cells.  A query first searches its own cell and then all cells within reach of
the test.  Cells are cut to the size of a task, however many vectors there are, and so are
the queries that meet in one.

Equal vectors are searched as one that carries its smallest ids; more than ``k + 1`` of
them can't be among anyone's neighbours.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.common import stored

PROJECTIONS = 8
#: Vectors on which the planes of the tree are fitted, at most, and levels of the tree.
FITTED_ON, MOST_LEVELS = 20_000, 10
#: Vectors that a cell should hold, and vectors or queries that a task takes at most, about.
CELL_SIZE, TASK_SIZE = 1_000, 10_000
#: Candidates of a query measured at first; each further step takes twice as many.
FIRST_STEP = 64


def chi_square_quantile(p: float, degrees: int) -> float:
    """Value below which a share ``p`` of a chi-square distribution lies, for an even
    number of degrees of freedom."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))
        low, high = (2 * half, high) if below < p else (low, 2 * half)
    return high


class ProjectedTree:
    """The projections and a kd-tree that halves a sample of vectors at every level."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.weights = np.random.default_rng(7).standard_normal((sample.shape[1], PROJECTIONS))
        self.levels = levels
        self.axis, self.plane = np.zeros(2**levels, int), np.zeros(2**levels)
        self.low = np.full((2**levels, PROJECTIONS), -np.inf)
        self.high = -self.low
        self._halve(1, sample @ self.weights, self.low[0].copy(), self.high[0].copy())

    def _halve(self, node: int, points: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        if node >= 2**self.levels:
            self.low[node - 2**self.levels], self.high[node - 2**self.levels] = low, high
            return
        axis = int(np.ptp(points, axis=0).argmax()) if len(points) else 0
        plane = float(np.median(points[:, axis])) if len(points) else 0.0
        self.axis[node], self.plane[node] = axis, plane
        above = points[:, axis] > plane
        below_high, above_low = high.copy(), low.copy()
        below_high[axis] = above_low[axis] = plane
        self._halve(2 * node, points[~above], low, below_high)
        self._halve(2 * node + 1, points[above], above_low, high)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        points = vectors @ self.weights
        node = np.ones(len(points), int)
        for _ in range(self.levels):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.plane[node])
        return node - 2**self.levels

    def cells_within(self, vector: np.ndarray, reach: float) -> np.ndarray:
        """Cells that hold projections at most ``reach`` away."""
        point = vector @ self.weights
        outside = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero((outside**2).sum(axis=1) <= reach**2 * (1 + 1e-9) + 1e-9)


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).astype(np.float64).reshape(-1, dims)


def _distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Each distinct vector with its ``k + 1`` smallest ids and the first of them as ``key``."""
    smallest = Window.partitionBy("vector").orderBy("id")
    few = vectors.distinct().withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    ids = F.array_sort(F.collect_list("id")).alias("ids")
    return few.groupBy("vector").agg(ids).select(F.col("ids")[0].alias("key"), "vector", "ids")


def _search(query: np.ndarray, projected: np.ndarray, vectors: np.ndarray, bound: float, k: int, limit: float):
    """Places of and distances to vectors among which the ``k`` nearest are, by growing
    projected distance until the chi-square test holds."""
    near = np.flatnonzero(projected <= limit * bound**2 * (1 + 1e-9) + 1e-9)
    near = near[np.argsort(projected[near])]
    distances, step = np.zeros(0), FIRST_STEP
    while len(distances) < len(near):
        more = near[len(distances) : len(distances) + step]
        if bound < np.inf and projected[more[0]] > limit * bound**2 * (1 + 1e-9) + 1e-9:
            break
        distances = np.concatenate([distances, np.sqrt(((vectors[more] - query) ** 2).sum(axis=1))])
        if len(distances) >= k:
            bound = min(bound, float(np.partition(distances, k - 1)[k - 1]))
        step *= 2
    return near[: len(distances)], distances


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", sure: float = 0.95
) -> DataFrame:
    """The ``k`` nearest vectors of each query, itself left out: ``query_id``, ``rank`` from
    1, the neighbour's id under ``id_col`` and the Euclidean distance as ``score``.

    ``is_query`` tells which rows are queries.  Every neighbour is found with a probability
    of ``sure`` or more; distances are exact.  Of equally near ones the smaller id comes
    first; queries with fewer candidates have fewer rows.  Rows without an id, null or
    empty vectors, vectors of zeros, with null or non-finite values, or of another length
    than most take no part.  Repeated rows count once.
    """
    spark = vectors.sparkSession
    value = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN is above infinity
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & F.forall("vector", value) & F.exists("vector", lambda x: x != 0)
    )
    dims = usable.agg(F.mode(F.size("vector"), True)).first()[0]
    if dims is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    usable = usable.where(F.size("vector") == dims)
    distinct = stored(_distinct_vectors(usable.select("id", "vector"), k), "neighbours-vectors")
    n = distinct.count()
    levels = min(MOST_LEVELS, max(0, math.ceil(math.log2(n / CELL_SIZE))))
    sample = distinct.orderBy(F.xxhash64("key"), "key").limit(FITTED_ON).select("vector").toArrow()
    tree = ProjectedTree(_matrix(sample["vector"], dims), levels)
    limit = chi_square_quantile(sure, PROJECTIONS)

    @F.arrow_udf("int")
    def cell(found: pa.Array) -> pa.Array:
        return pa.array(tree.cells(_matrix(found, dims)).astype(np.int32))

    @F.arrow_udf("array<int>")
    def reached(found: pa.Array, bounds: pa.Array) -> pa.Array:
        pairs = zip(_matrix(found, dims), np.asarray(bounds))
        return pa.array([tree.cells_within(v, b * math.sqrt(limit)) for v, b in pairs], pa.list_(pa.int32()))

    def search(queries: pa.Table, others: pa.Table) -> pa.Table:
        """The ``k + 1`` nearest ids in a cell of each query that meets it."""
        theirs, ids = _matrix(others["vector"], dims), others["ids"].to_pylist()
        points, rows = theirs @ tree.weights, []
        asked = zip(queries["key"].to_pylist(), _matrix(queries["vector"], dims), queries["bound"].to_pylist())
        for key, query, bound in asked if len(ids) else ():
            projected = ((points - query @ tree.weights) ** 2).sum(axis=1)
            places, distances = _search(query, projected, theirs, bound, k + 1, limit)
            best = np.flatnonzero(distances <= np.partition(distances, k)[k]) if len(distances) > k else range(len(distances))
            rows += sorted((key, float(distances[i]), id_) for i in best for id_ in ids[places[i]])[: k + 1]
        return pa.table(dict(zip(("key", "score", "id"), map(pa.array, zip(*rows))))) if rows else nothing

    nothing = pa.table({"key": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "id": pa.array([], pa.int64())})
    asking = usable.where("asks").select(F.col("id").alias("query_id"), "vector").distinct()
    asking = stored(asking.join(distinct, "vector").select("query_id", "key", "vector"), "neighbours-queries")
    queries = asking.groupBy("key").agg(F.first("vector").alias("vector")).withColumn("cell", cell("vector"))
    query_parts = 1 + asking.count() // TASK_SIZE
    cell_parts = 1 + n // 2**levels // TASK_SIZE
    part = lambda parts: F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    meeting = ["cell", "cell_part", "query_part"]
    cells = distinct.withColumns({"cell": cell("vector"), "cell_part": part(cell_parts)}).withColumn("query_part", every(query_parts))

    def met(queries: DataFrame) -> DataFrame:
        sides = queries.withColumn("query_part", part(query_parts)).groupBy(*meeting), cells.groupBy(*meeting)
        return sides[0].cogroup(sides[1]).applyInArrow(lambda a, b: search(a, b), "key long, score double, id long")

    at_home = met(queries.withColumns({"cell_part": F.lit(0), "bound": F.lit(float("inf"))}))
    bounds = at_home.groupBy("key").agg(F.when(F.count("*") > k, F.max("score")).alias("bound"))
    bounded = queries.drop("cell").join(bounds, "key", "left").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
    bounded = stored(bounded, "neighbours-bounds")
    routed = bounded.withColumn("cell", F.explode(reached("vector", "bound"))).withColumn("cell_part", every(cell_parts))
    nearest = Window.partitionBy("key").orderBy("score", "id")
    best = met(routed).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    lists = best.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("score", "id"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (
        asking.select("query_id", "key")
        .join(lists, "key")
        .select("query_id", F.posexplode(others).alias("rank", "found"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("found.id").alias(id_col), "found.score")
    )
