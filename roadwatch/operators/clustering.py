"""K-means clusters of violation coordinates.

The points are first folded into micro-cells of 10^-3 degrees (about 110 m):
one row per occupied cell with its point count and the mean of its points.
Points that occupy few cells are told apart exactly instead.
MLlib fits weighted k-means (k-means|| start, Lloyd iterations) from several
starts on the centroids of districts, cells ten times as wide, whose number is
bounded by the area covered, not by the number of violations; the weighted
objective equals the point objective up to a constant.  Exact Lloyd steps over
the micro-cells and then over the individual points refine the best centres
until each is the mean of the points nearest to it (a few passes over the
points), and the centres are numbered by ascending latitude, then longitude.  The nearest-centre assignment is one JVM expression over the k
centre literals; only the k centres ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadwatch.config import new_run_dir

POINT = ("Latitude", "Longitude")


def coordinate_points(df: DataFrame) -> DataFrame:
    """Rows that have both coordinates (NaN excluded); every repeat is a point."""
    lat, lon = (F.col(c) for c in POINT)
    return df.where(lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon))


def coordinate_features(df: DataFrame) -> DataFrame:
    """Adds ``features = [Latitude, Longitude]``, unscaled, for MLlib."""
    assembler = VectorAssembler(inputCols=list(POINT), outputCol="features")
    return assembler.transform(coordinate_points(df))


def _sq_dist(center) -> Column:
    dlat = F.col(POINT[0]) - F.lit(float(center[0]))
    dlon = F.col(POINT[1]) - F.lit(float(center[1]))
    return dlat * dlat + dlon * dlon


def nearest_center(centers) -> Column:
    """Number of the nearest centre, ties to the lower number.

    One ``least`` over (distance, number) pairs: each distance is computed
    once and the pair order breaks ties by number.
    """
    pairs = [F.struct(_sq_dist(c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centers)]
    best = F.least(*pairs) if len(pairs) > 1 else pairs[0]
    return best.getField("i").cast("int")


def _member_means(points: DataFrame, models: dict[int, list]) -> dict[int, list]:
    """The mean of the members of each centre, for several models in one pass.

    Each task adds up its own points, by their weight ``w`` if they have one, and hands on
    a row per centre.
    """
    weighted = "w" in points.columns
    places = {k: np.array(centers) for k, centers in models.items()}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros((3, len(centers))) for k, centers in places.items()}
        for batch in batches:
            lat, lon = (batch[c].to_numpy(zero_copy_only=False) for c in POINT)
            w = batch["w"].to_numpy(zero_copy_only=False) if weighted else np.ones(len(lat))
            parts = (w, w * lat, w * lon)
            for k, centers in places.items():
                nearest = np.argmin([(lat - a) ** 2 + (lon - b) ** 2 for a, b in centers], axis=0)
                sums[k] += [np.bincount(nearest, part, len(centers)) for part in parts]
        rows = [(k, c, *sums[k][:, c].tolist()) for k in places for c in range(len(places[k]))]
        yield pa.RecordBatch.from_pydict(dict(zip(("k", "c", "w", "a", "b"), map(pa.array, zip(*rows)))))

    sums = points.select(*POINT, *(["w"] if weighted else [])).mapInArrow(add_up, "k long, c long, w double, a double, b double")
    means = sums.groupBy("k", "c").agg(*(F.sum(c).alias(c) for c in ("w", "a", "b"))).where("w > 0").collect()
    return {k: sorted((r["a"] / r["w"], r["b"] / r["w"]) for r in means if r["k"] == k) for k in models}


def _farthest_point(points: DataFrame, centers) -> tuple:
    """The point farthest from its nearest centre, the smallest of equals."""
    away = F.least(*(_sq_dist(c) for c in centers)) if len(centers) > 1 else _sq_dist(centers[0])
    best = F.min_by(F.struct(*POINT), F.struct(-away, *POINT))
    return tuple(points.agg(best.alias("p")).first()["p"])


def refine_models(points: DataFrame, models: dict[int, list], tol: float = 1e-7) -> dict[int, list]:
    """Lloyd steps until each centre of each model equals the mean of its members.

    Each step is one pass over the points for all models (number of clusters: centres)
    that still move, and returns a row per centre.  A step never raises the cost, so the
    steps end.  Where a model has fewer centres than clusters left, because some had no
    members, the farthest point becomes a new one; ``points`` must hold at least as many
    distinct points.  Centres are sorted by (Latitude, Longitude).
    """
    current = {k: sorted({(float(a), float(b)) for a, b in centers}) for k, centers in models.items()}
    moving = set(current)
    while moving:
        for k, new in _member_means(points, {k: current[k] for k in sorted(moving)}).items():
            old, current[k] = current[k], new
            if len(new) < k:
                current[k] = sorted({*new, _farthest_point(points, new)})
            elif len(new) == len(old) and max(abs(x - y) for p, q in zip(new, old) for x, y in zip(p, q)) <= tol:
                moving.remove(k)
    return current


# With fewer occupied cells than this, the distinct points are fitted instead.
MIN_CELLS = 1_000


def _folded(points: DataFrame, keys: list[Column], weight: str = "1.0D") -> DataFrame:
    """Points folded per key: their weight ``w``, mean and its feature vector.

    A partial aggregation, so a hot key is folded inside each task.
    """
    groups = points.groupBy(*(key.alias(f"_{i}") for i, key in enumerate(keys)))
    each = F.expr(weight)
    w = F.sum(each)
    means = groups.agg(w.alias("w"), *((F.sum(each * F.col(c)) / w).alias(c) for c in POINT))
    return VectorAssembler(inputCols=list(POINT), outputCol="features").transform(means.select(*POINT, "w"))


def _cell(decimals: int) -> list[Column]:
    return [F.round(F.col(c), decimals) for c in POINT]


#: Folded rows that a task takes.
TASK_CELLS = 100_000


def _kept(folded: DataFrame, least: int = 0) -> DataFrame | None:
    """Folded rows in memory, or None if they are fewer than ``least``.

    A fit runs hundreds of short jobs over them, so they are packed into few tasks.
    """
    spread = folded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = spread.count()
        if rows < least:
            return None
        packed = spread.coalesce(1 + rows // TASK_CELLS).persist(StorageLevel.MEMORY_AND_DISK)
        packed.count()
        return packed
    finally:
        spread.unpersist()


def fit_points(df: DataFrame, decimals: int = 3) -> DataFrame:
    """What stands for the points in a fit: the means of ``10**-decimals`` degree cells
    or, where the points occupy few cells, every distinct point."""
    points = coordinate_points(df)
    return _kept(_folded(points, _cell(decimals)), MIN_CELLS) or _kept(_folded(points, [F.col(c) for c in POINT]))


def _districts(cells: DataFrame, decimals: int = 2) -> DataFrame:
    """Cells folded to wider ones, unless these are few: what the many starts are fitted on."""
    return _kept(_folded(cells, _cell(decimals), "w"), MIN_CELLS) or cells


# Starts per fit: k-means|| (ten rounds) and random starts alternate.
# Far-off points (swapped or zeroed coordinates) trap single starts in poor
# optima, and each start mode misses basins the other finds.
INIT_MODES = ("k-means||", "random", "k-means||", "random", "k-means||", "random")
INIT_STEPS = 10


def _fit_cells(cells: DataFrame, k: int, seed: int, max_iter: int, init_mode: str = "k-means||"):
    kmeans = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=1e-6, initMode=init_mode, initSteps=INIT_STEPS,
        featuresCol="features", weightCol="w",
    )
    model = kmeans.fit(cells)
    return model.summary.trainingCost, [tuple(map(float, c)) for c in model.clusterCenters()]


def _fit_many(points: DataFrame, cells: DataFrame, ks, seed: int, max_iter: int) -> dict:
    """Best centres per k over the ``INIT_MODES`` starts (seeds ``seed``
    onwards), fitted as concurrent jobs on the districts (the weighted cost
    orders the fits like the point cost), then refined on the cells, which keeps
    the passes over the points few, and on the points.  Where there are no more distinct points than
    clusters, the points are the centres."""
    few = [(float(r[0]), float(r[1])) for r in cells.select(*POINT).limit(max(ks) + 1).collect()]
    exact = {k: sorted(few) for k in ks if len(few) <= k}
    ks = [k for k in ks if k not in exact]
    if not ks:
        return exact
    tasks = [(k, seed + r, mode) for k in ks for r, mode in enumerate(INIT_MODES)]
    districts = _districts(cells)
    try:
        with ThreadPoolExecutor(max_workers=min(len(tasks), 16)) as pool:
            fits = list(pool.map(lambda t: (t[0], _fit_cells(districts, t[0], t[1], max_iter, t[2])), tasks))
    finally:
        if districts is not cells:
            districts.unpersist()
    best = {}
    for k, (cost, centers) in fits:
        if k not in best or cost < best[k][0]:
            best[k] = (cost, centers)
    return exact | refine_models(points, refine_models(cells, {k: centers for k, (_, centers) in best.items()}))


def _stored_points(df: DataFrame) -> DataFrame:
    """The coordinates alone, written once for all the passes over them."""
    path = new_run_dir(df.sparkSession, "cluster_points")
    points = coordinate_points(df).select(*POINT)
    points.write.parquet(path)
    return df.sparkSession.read.schema(points.schema).parquet(path)


def fit_clusters(df: DataFrame, k: int = 4, seed: int = 1, max_iter: int = 100) -> list:
    """Fit k-means and return the refined, renumbered centres as (lat, lon) pairs.

    Raises ``ValueError`` on input with no points.
    """
    points = _stored_points(df)
    cells = fit_points(points)
    try:
        if cells.isEmpty():
            raise ValueError("k-means needs at least one point with coordinates")
        return _fit_many(points, cells, [k], seed, max_iter)[k]
    finally:
        cells.unpersist()


def assign_clusters(df: DataFrame, centers) -> DataFrame:
    """Adds ``prediction``, the number of the nearest centre."""
    return coordinate_points(df).withColumn("prediction", nearest_center(centers))


def cluster_centers(spark: SparkSession, centers, assigned: DataFrame | None = None) -> DataFrame:
    """The centres as rows ``cluster, Latitude, Longitude`` (plus ``size`` when
    the assigned rows are given)."""
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(centers)]
    out = spark.createDataFrame(rows, "cluster int, Latitude double, Longitude double")
    if assigned is None:
        return out
    sizes = assigned.groupBy(F.col("prediction").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    # Both sides hold at most k rows.
    return (
        out.join(F.broadcast(sizes), on="cluster", how="left")
        .select("cluster", "Latitude", "Longitude", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))
        .orderBy("cluster")
    )


def _least_distance(centers) -> Column:
    dists = [_sq_dist(c) for c in centers]
    return F.least(*dists) if len(dists) > 1 else dists[0]


def clustering_cost(df: DataFrame, centers) -> DataFrame:
    """One row: the sum over points of squared distance to the nearest centre."""
    return coordinate_points(df).agg(F.sum(_least_distance(centers)).alias("cost"))


def cost_by_k(df: DataFrame, ks=range(2, 9), seed: int = 1, max_iter: int = 100) -> DataFrame:
    """Within-cluster cost for each k, to choose the number of clusters.

    ``df`` is read once, whatever the number of models.  All fits share one persisted
    copy of the districts and run as concurrent Spark jobs; refinement and cost take
    all models together through the stored points.
    """
    spark = df.sparkSession
    points = _stored_points(df)
    cells = fit_points(points)
    try:
        if cells.isEmpty():
            raise ValueError("k-means needs at least one point with coordinates")
        centers = _fit_many(points, cells, list(ks), seed, max_iter)
    finally:
        cells.unpersist()
    costs = points.agg(*(F.sum(_least_distance(centers[k])).alias(str(k)) for k in ks)).first()
    return spark.createDataFrame([(int(k), float(costs[str(k)])) for k in ks], "k int, cost double")
