"""Records in order, and chains of them, without all records of a key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from roadwatch.sources.sinks import stored


def successive(rows: DataFrame, key: str, record: str, with_first: bool = False) -> DataFrame:
    """Every record with the one directly before it of the same key: ``key``, ``first``
    and ``second``.  ``with_first`` adds the first record of each key, with nothing before it.

    ``record`` is a struct whose fields give the order.  The rows are cut into ranges of
    key and record, so a key with very many records takes several tasks; the last record of
    each range is carried over to the key's next one.
    """
    ranged = rows.select(key, F.col(record).alias("second")).repartitionByRange(key, "second")
    # the ranges are drawn from a sample: kept, so that a lost task can't draw others
    ranged = stored(ranged.withColumn("_range", F.spark_partition_id()), "ranges_of_records")
    inside = Window.partitionBy(key, "_range").orderBy("second")
    pairs = ranged.select(key, F.lag("second").over(inside).alias("first"), "second")
    ends = ranged.groupBy(key, "_range").agg(F.min("second").alias("second"), F.max("second").alias("last"))
    across = Window.partitionBy(key).orderBy("_range")
    borders = ends.select(key, F.lag("last").over(across).alias("first"), "second")
    if not with_first:
        borders = borders.where("first IS NOT NULL")
    return pairs.where("first IS NOT NULL").unionByName(borders)


def chain_starts(links: DataFrame) -> DataFrame:
    """Where the chain that leads to each node begins: ``node`` and ``start``.

    ``links`` has for each ``node`` that is not a start the one ``before`` it, once.  Each
    round doubles the steps taken back.
    """
    steps = stored(links.select("node", F.col("before").alias("start")), "chain_steps")
    while True:
        further = steps.select(F.col("node").alias("start"), F.col("start").alias("before"))
        joined = stored(steps.join(further, "start", "left"), "chain_steps")
        if joined.where("before IS NOT NULL").isEmpty():
            return steps
        steps = joined.select("node", F.coalesce("before", "start").alias("start"))
