"""Hotspots of any shape and number: places where violations lie densely.

A record is dense if a given share of all records lies within reach of it.  Dense records
within reach of one another form a hotspot, and records around them belong to the nearest.

Records are compared by the cells they lie in, never all with all.  The bounding boxes of two
cells tell the least and greatest distance of their records, which settles most pairs of
cells at once; only the others are cut into cells of half the size.  Where few pairs of
places are left, these are compared themselves.  Cells are cubes around points on a sphere,
so that poles and the date line need no care.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from roadwatch.operators.clustering import POINT, coordinate_points
from roadwatch.sources.sinks import stored

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")
#: Level of the places themselves, below that of all cells.
PLACES = -1
#: Pairs of places that are compared rather than cut into smaller cells.
PLACE_PAIRS = 5_000_000
#: Number of places for which places are counted in so many pairs; more places may take more,
#: in proportion, as ever smaller cells would make more pairs of cells than there are places.
PLACES_AT_LEAST = 5_000
#: About as many places of a cell are compared at once.
PLACES_AT_ONCE = 1_000


def _places(records: DataFrame, reach_m: float) -> DataFrame:
    """Each distinct position once: number of records, smallest id and place on a sphere.

    The axes are in units of ``reach_m``, measured straight through the sphere.
    """
    lat, lon = (F.radians(c) for c in POINT)
    unit = EARTH_RADIUS_M / (2 * EARTH_RADIUS_M * math.sin(reach_m / (2 * EARTH_RADIUS_M)))
    return (
        coordinate_points(records)
        .groupBy(*POINT)
        .agg(F.count(F.lit(1)).alias("n"), F.min("ViolationID").alias("least_id"))
        .withColumns({"x": unit * F.cos(lat) * F.cos(lon), "y": unit * F.cos(lat) * F.sin(lon), "z": unit * F.sin(lat)})
    )


def _cell(level: int) -> Column:
    """Cell of a place: a little over the reach wide at level 0, half as wide at each next one."""
    if level == PLACES:
        return F.array(*AXES)
    return F.array(*(F.floor(F.col(c) / (1.001 / 2**level)).cast("double") for c in AXES))


def _cells_around(cell: str) -> Column:
    """A cell of level 0 and those next to it: all that lies within reach of its places."""
    steps = F.array(*(F.array(*(F.lit(float(d)) for d in (i, j, k))) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)))
    return F.transform(steps, lambda step: F.zip_with(cell, step, lambda a, b: a + b))


def _nodes(places: DataFrame, level: int, above: int, name: str) -> DataFrame:
    """Occupied cells (by ``label``) as structs called ``name``, with their cell at level ``above``."""
    corners = [f(c).alias(f"{c}_{f.__name__}") for c in AXES for f in (F.min, F.max)]
    cells = places.groupBy(_cell(above).alias(f"{name}_above"), _cell(level).alias("cell"), "label").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("places"), *corners
    )
    return cells.select(f"{name}_above", F.struct("cell", "label", "n", "places", *(f"{c}_{f}" for c in AXES for f in ("min", "max"))).alias(name))


def _measured(pairs: DataFrame) -> DataFrame:
    """Adds the squares of the least and greatest distance between two cells' places."""
    gaps = [(F.col(f"s.{c}_min") - F.col(f"q.{c}_max"), F.col(f"q.{c}_min") - F.col(f"s.{c}_max")) for c in AXES]
    near = sum((F.greatest(F.lit(0.0), a, b) * F.greatest(F.lit(0.0), a, b) for a, b in gaps), F.lit(0.0))
    # the widest span is the larger of the two gaps seen from the far sides
    far = sum((F.greatest(a * a, b * b) for a, b in (
        (F.col(f"s.{c}_max") - F.col(f"q.{c}_min"), F.col(f"q.{c}_max") - F.col(f"s.{c}_min")) for c in AXES
    )), F.lit(0.0))
    return pairs.withColumns({"near": near, "far": far}).where("near <= 1")


def _inside(places: DataFrame, cells: DataFrame, level: int) -> DataFrame:
    """The places in some of the cells of a level, given as ``cell``.

    Few cells stay open at a level, however many places they hold, so they go to every task.
    """
    return places.join(F.broadcast(cells.distinct()), _cell(level) == F.col("cell"), "left_semi")


def _search(
    asking: DataFrame,
    asked: DataFrame,
    judge: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame, int, float], DataFrame | None] = lambda left, level, work: None,
) -> Iterator[tuple[int, DataFrame]]:
    """Judge pairs of cells ``q`` of ``asking`` and ``s`` of ``asked`` within reach, level by level.

    ``judge`` adds ``verdict``, null where there is none yet, and ``open``, whether the pair is
    to be looked at more closely; it may change ``sure``, which is handed down.  Yields each
    level with the pairs that have a verdict.  ``finish`` gets the open pairs of a level and
    their number of pairs of places, and may return the places ``q`` with a verdict itself.
    """
    level = 0
    pairs = (
        _nodes(asking, 0, 0, "q").withColumn("s_above", F.explode(_cells_around("q_above")))
        .join(_nodes(asked, 0, 0, "s"), "s_above").select("q", "s", F.lit(0).cast("long").alias("sure"))
    )
    while True:
        judged = judge(_measured(pairs)).where("verdict is not null or open").select("q", "s", "sure", "verdict", "open")
        judged = stored(judged, "dense_areas_pairs")
        yield level, judged.where("verdict is not null")
        # two labels need one verdict; only dense areas have labels on both sides, and they are few
        labels = [F.col("q.label").alias("q_label"), F.col("s.label").alias("s_label")]
        settled = F.broadcast(judged.where("verdict is not null and q.label is not null").select(*labels).distinct())
        left = judged.where("open").select("*", *labels).join(settled, ["q_label", "s_label"], "left_anti")
        work = left.agg(F.sum(F.col("q.places").cast("double") * F.col("s.places"))).first()[0]
        if work is None:
            return
        last = finish(left, level, work)
        if last is not None:
            yield PLACES, last
            return
        above, level = level, PLACES if work <= PLACE_PAIRS else level + 1
        parents = left.select(
            F.col("q.cell").alias("q_above"), F.col("s.cell").alias("s_above"), "sure", "q_label", "s_label"
        )
        for name, places in (("q", asking), ("s", asked)):
            finer = _nodes(_inside(places, left.select(f"{name}.cell"), above), level, above, name)
            same = F.col(f"{name}.label").eqNullSafe(F.col(f"{name}_label"))
            parents = parents.join(finer, f"{name}_above").where(same)
        pairs = parents.select("q", "s", "sure")


def _packed(places: DataFrame, cells: DataFrame, level: int, name: str) -> DataFrame:
    """The places of each cell as arrays, in parts of about ``PLACES_AT_ONCE``.

    ``cells`` has a struct called ``name`` with the ``cell`` and its number of ``places``.
    """
    cells = cells.select(F.col(f"{name}.cell").alias(f"{name}_cell"), F.col(f"{name}.places").alias("size")).distinct()
    part = F.pmod(F.xxhash64(*AXES), 1 + F.floor(F.col("size") / PLACES_AT_ONCE))
    return (
        places.join(F.broadcast(cells), _cell(level) == F.col(f"{name}_cell"))
        .groupBy(f"{name}_cell", part.alias(f"{name}_part"))
        .agg(F.collect_list(F.struct(*AXES, "n")).alias("all"))
        .select(f"{name}_cell", f"{name}_part", *(F.col(f"all.{c}").alias(f"{name}_{c}") for c in (*AXES, "n")))
    )


def _count_within_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For places ``q`` the records at places ``s`` within reach.

    Rows that follow one another with the same places ``q`` are counted together, a bounded
    number of places ``s`` at once; what they give is to be added up.
    """
    for batch in batches:
        starts = {c: batch[c].offsets.to_numpy() for c in ("q_x", "s_x")}
        values = {c: batch[c].values.to_numpy() for c in batch.schema.names if c[:2] in ("q_", "s_") and c[2:] in (*AXES, "n")}
        keys = list(zip(batch["q_cell"].to_pylist(), batch["q_part"].to_pylist()))
        changes = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
        for first, end in zip(changes, [*changes[1:], len(keys)]):
            own = slice(*starts["q_x"][first : first + 2])
            asking = [values[f"q_{c}"][own] for c in AXES]
            inside = np.zeros(len(asking[0]), np.int64)
            for start in range(starts["s_x"][first], starts["s_x"][end], PLACES_AT_ONCE):
                others = slice(start, min(start + PLACES_AT_ONCE, starts["s_x"][end]))
                gaps = [one[:, None] - values[f"s_{c}"][others] for c, one in zip(AXES, asking)]
                inside += np.where(sum(gap * gap for gap in gaps) <= 1, values["s_n"][others], 0).sum(axis=1)
            yield pa.RecordBatch.from_pydict({
                **dict(zip(AXES, asking)), "sure": np.full(len(inside), batch["sure"][first].as_py()), "inside": inside
            })


def _dense_places(places: DataFrame, least: int) -> DataFrame:
    """Places with at least ``least`` records within reach, their own included."""
    cell = Window.partitionBy("q.cell")

    def judge(pairs: DataFrame) -> DataFrame:
        whole = F.col("far") <= 1
        return (
            pairs.withColumn("perhaps", F.coalesce(F.sum(F.when(~whole, F.col("s.n"))).over(cell), F.lit(0)))
            .withColumn("sure", F.col("sure") + F.coalesce(F.sum(F.when(whole, F.col("s.n"))).over(cell), F.lit(0)))
            .withColumn("verdict", F.when(F.col("sure") >= least, True))
            .withColumn("open", F.col("verdict").isNull() & ~whole & (F.col("sure") + F.col("perhaps") >= least))
        )

    most = PLACE_PAIRS * max(1.0, places.count() / PLACES_AT_LEAST)
    compared_places = places

    def finish(left: DataFrame, level: int, work: float) -> DataFrame | None:
        nonlocal compared_places
        if work > most:
            return None
        compared_places = _inside(places, left.select("q.cell"), level)
        pairs = left.select(F.col("q.cell").alias("q_cell"), F.col("s.cell").alias("s_cell"), "sure")
        compared = (
            pairs.join(_packed(places, left, level, "s"), "s_cell").drop("s_cell", "s_part")
            .join(_packed(places, left, level, "q").drop("q_n").hint("merge"), "q_cell")  # keeps a cell's rows together
            .mapInArrow(_count_within_reach, "x double, y double, z double, sure long, inside long")
        )
        dense = compared.groupBy(*AXES, "sure").agg(F.sum("inside").alias("inside")).where(F.col("sure") + F.col("inside") >= least)
        return dense.select(F.struct(F.array(*AXES).alias("cell")).alias("q"))

    places = places.withColumn("label", F.lit(None).cast("string"))
    found = []
    for level, dense in _search(places, places, judge, finish):
        among = compared_places if level == PLACES else places
        found.append(among.join(dense.select(F.col("q.cell").alias("cell")).distinct(), _cell(level) == F.col("cell"), "left_semi"))
    return reduce(DataFrame.union, found).drop("label")


def _smallest_linked(names: Iterable[str], links: Iterable[tuple[str, str]]) -> dict[str, str]:
    """For each name the smallest that links lead to."""
    parent = {name: name for name in names}

    def root(name: str) -> str:
        while parent[name] != name:
            parent[name] = name = parent[parent[name]]
        return name

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {name: root(name) for name in parent}


def _with_hotspots(dense: DataFrame) -> DataFrame:
    """Adds ``label``, the smallest id of a dense place's hotspot.

    Places in one cell of level 1 are within reach of one another.  Each dense place has a
    fixed share of all records around it, so the number of such cells depends on that share
    alone (some 50,000 at most for 0.3 %), not on the data: the driver can link them.
    """
    areas = dense.groupBy(_cell(1).alias("area")).agg(F.min("least_id").alias("label"))
    places = stored(dense.join(areas, _cell(1) == F.col("area")).drop("area"), "dense_areas_places")

    def judge(pairs: DataFrame) -> DataFrame:
        linked = F.when(F.col("far") <= 1, True)
        return pairs.where("q.label < s.label").withColumns({"verdict": linked, "open": linked.isNull()})

    links = [
        tuple(row)
        for _, linked in _search(places, places, judge)
        for row in linked.select("q.label", "s.label").distinct().toLocalIterator()
    ]
    names = [row["label"] for row in places.select("label").distinct().toLocalIterator()]
    hotspots = dense.sparkSession.createDataFrame(list(_smallest_linked(names, links).items()), "label string, hotspot string")
    return places.join(hotspots, "label").drop("label").withColumnRenamed("hotspot", "label")


def _around(others: DataFrame, dense: DataFrame) -> DataFrame:
    """Places within reach of a dense one, with the ``hotspot_id`` of the nearest."""
    cell = Window.partitionBy("q.cell")

    def judge(pairs: DataFrame) -> DataFrame:
        closest = F.least(F.lit(1.0), F.min("far").over(cell))
        reached = F.min("far").over(cell) <= 1
        first, last = F.min("s.label").over(cell), F.max("s.label").over(cell)
        exact = F.max(F.col("far") - F.col("near")).over(cell) == 0
        return (
            pairs.withColumns({"closest": closest, "reached": reached}).where("near <= closest")
            .withColumn("verdict", F.when(F.col("reached") & ((first == last) | exact), first))
            .withColumn("open", F.col("verdict").isNull())
        )

    others = others.withColumn("label", F.lit(None).cast("string"))
    found = []
    for level, near in _search(others, dense, judge):
        cells = near.select(F.col("q.cell").alias("cell"), F.col("verdict").alias("hotspot_id")).distinct()
        found.append(others.join(cells, _cell(level) == F.col("cell")).select(*POINT, "hotspot_id"))
    return reduce(DataFrame.union, found)


def dense_hotspots(records: DataFrame, share: float = 0.003, reach_m: float = 300.0) -> DataFrame:
    """(ViolationID, hotspot_id, is_dense) for every record in a hotspot.

    A record is dense if at least ``share`` of all records, itself included, lie at most
    ``reach_m`` metres away.  ``hotspot_id`` is the smallest id among the hotspot's dense
    records.  Other records go to the nearest dense one within reach, of equally near ones to
    the smaller ``hotspot_id``.  Records without coordinates count among all records but are
    in no hotspot; of rows that repeat an id, each counts and is returned.
    """
    records = stored(records.select("ViolationID", *POINT), "dense_areas_records")
    places = stored(_places(records, reach_m), "dense_areas_places")
    least = max(1, math.ceil(Fraction(str(share)) * records.count()))
    dense = _with_hotspots(stored(_dense_places(places, least), "dense_areas_places"))
    dense = stored(dense, "dense_areas_places")
    cells = dense.select(_cell(0).alias("own")).distinct().select(F.explode(_cells_around("own")).alias("cell"))
    others = _inside(places, cells, 0).join(dense, list(POINT), "left_anti")
    labels = dense.select(*POINT, F.col("label").alias("hotspot_id"), F.lit(True).alias("is_dense")).union(
        _around(others, dense).withColumn("is_dense", F.lit(False))
    )
    return records.join(labels, list(POINT)).select("ViolationID", "hotspot_id", "is_dense")
