"""k-means laws: separated blobs are recovered, centres are the means of
their members, every point sits at its nearest centre, numbering is by position."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roadwatch.operators import clustering as C


def _blobs(spark, per_blob=60, seed=5):
    rng = random.Random(seed)
    rows = []
    for lat in (-10.0, 10.0):
        for lon in (-10.0, 10.0):
            rows += [(lat + rng.uniform(-0.5, 0.5), lon + rng.uniform(-0.5, 0.5)) for _ in range(per_blob)]
    rows += rows[:5]  # repeated rows are points too
    return spark.createDataFrame(rows, "Latitude double, Longitude double").repartition(3)


def test_blobs_are_recovered_and_numbered_by_position(spark):
    df = _blobs(spark)
    centers = C.fit_clusters(df, k=4, seed=1)
    assert centers == sorted(centers)
    assert {(round(a), round(b)) for a, b in centers} == {(-10, -10), (-10, 10), (10, -10), (10, 10)}
    labelled = C.assign_clusters(df, centers).toPandas()
    for i, (lat, lon) in enumerate(centers):
        members = labelled[labelled.prediction == i]
        assert abs(members.Latitude.mean() - lat) < 1e-4 and abs(members.Longitude.mean() - lon) < 1e-4
    pts = labelled[["Latitude", "Longitude"]].to_numpy()
    dist = ((pts[:, None, :] - np.array(centers)[None, :, :]) ** 2).sum(axis=2)
    assert (dist.argmin(axis=1) == labelled.prediction.to_numpy()).all()
    sizes = C.cluster_centers(spark, centers, C.assign_clusters(df, centers)).collect()
    assert sum(r["size"] for r in sizes) == df.count()


def test_result_does_not_depend_on_partitioning(spark):
    df = _blobs(spark)
    a = C.fit_clusters(df.repartition(1), k=4, seed=1)
    b = C.fit_clusters(df.repartition(7), k=4, seed=1)
    assert np.allclose(a, b, atol=1e-9)


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (3.0, 4.0)], "Latitude double, Longitude double")
    assert C.fit_clusters(df, k=4) == [(1.0, 2.0), (3.0, 4.0)]


def test_empty_input_is_an_error(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "Latitude double, Longitude double")
    with pytest.raises(ValueError):
        C.fit_clusters(df, k=4)


def test_cost_by_k_is_a_real_fit_cost(spark):
    df = _blobs(spark)
    costs = {r["k"]: r["cost"] for r in C.cost_by_k(df, ks=range(2, 6)).collect()}
    assert costs[4] < costs[3] < costs[2]
    brute = C.clustering_cost(df, C.fit_clusters(df, k=4)).first()["cost"]
    assert costs[4] == pytest.approx(brute, rel=1e-9)


def test_cost_is_near_the_best_of_repeated_point_fits(spark, data_root):
    from pyspark.ml.clustering import KMeans

    from roadwatch.plans.inputs import cleaned_violations

    points = C.coordinate_points(cleaned_violations(spark, f"{data_root}/sf0.001")).select(*C.POINT).cache()
    features = C.coordinate_features(points)
    for k in (2, 4):
        best = min(
            KMeans(k=k, seed=s, maxIter=100, tol=1e-6).fit(features).summary.trainingCost for s in range(1, 9)
        )
        ours = C.clustering_cost(points, C.fit_clusters(points, k=k)).first()["cost"]
        assert ours <= 1.05 * best


def test_dense_points_keep_their_own_centres(spark):
    """Points closer together than a grid cell, and one repeated point."""
    near = [(17.0 + i * 1e-5, 78.0) for i in range(5)]
    for points, centres in (([near[0]] * 9, 1), (near[:2] + [(18.0, 78.0), (18.00001, 78.0)], 4), (near, 4)):
        df = spark.createDataFrame(points * 3, "Latitude double, Longitude double")
        assert len(C.fit_clusters(df, k=4)) == centres


def test_the_feed_is_read_once_for_any_number_of_models(spark):
    df = _blobs(spark)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    C.cost_by_k(df.mapInArrow(counted, df.schema), ks=range(2, 8)).collect()
    assert read.value == df.count()


def test_fits_run_over_few_tasks(spark):
    """A fit takes hundreds of jobs, so a small table must not be spread over many tasks."""
    points = spark.range(4_000).selectExpr("10 + id % 60 / 100.0D AS Latitude", "20 + id / 60 / 100.0D AS Longitude")
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cells = C.fit_points(points)
        assert cells.count() == 4_000 and cells.rdd.getNumPartitions() == 1
        cells.unpersist()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", aqe)


def test_weighted_means_equal_those_of_the_points(spark):
    rows = [(1.0, 1.0, 3.0), (2.0, 5.0, 1.0), (9.0, 9.0, 2.0), (8.0, 6.0, 2.0)]
    df = spark.createDataFrame(rows, "Latitude double, Longitude double, w double").repartition(3)
    means = C.refine_models(df, {1: [(0.0, 0.0)], 2: [(0.0, 0.0), (9.0, 9.0)]})
    assert means == {1: [(4.875, 4.75)], 2: [(1.25, 2.0), (8.5, 7.5)]}
