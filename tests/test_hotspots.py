"""Z-score hotspots and grid statistics on hand-built cell counts."""

from __future__ import annotations

import pytest

from roadwatch.operators import hotspots


def _cells(spark, counts):
    rows = [(float(i), float(i), int(c)) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "LatGrid double, LonGrid double, count bigint").coalesce(1)


@pytest.mark.parametrize(
    "counts,mean,std,hot",
    [
        ([1] * 9 + [11], 2.0, 3.162278, 1),
        ([1] * 5 + [2], 1.166667, 0.408248, 1),
        ([1] * 4 + [1000], 200.8, 446.766382, 0),
        ([1] + [3] * 7 + [5], 3.0, 1.0, 0),
        ([3, 3, 3], 3.0, 0.0, 0),
        ([7], 7.0, None, 0),
    ],
)
def test_zscore_cases(spark, counts, mean, std, hot):
    cells = _cells(spark, counts)
    stats = hotspots.grid_stats(cells).first()
    assert stats["mean"] == pytest.approx(mean, abs=1e-6)
    if std is None:
        assert stats["std"] is None
    else:
        assert stats["std"] == pytest.approx(std, abs=1e-6)
    assert hotspots.zscore_hotspots(cells).count() == hot


def test_no_cells_gives_null_stats_and_no_hotspots(spark):
    cells = spark.createDataFrame([], "LatGrid double, LonGrid double, count bigint")
    assert tuple(hotspots.grid_stats(cells).first()) == (None, None)
    assert hotspots.zscore_hotspots(cells).count() == 0


def test_largest_z_value(spark):
    z = hotspots.zscore_hotspots(_cells(spark, [1] * 9 + [11])).first()["ZScore"]
    assert z == pytest.approx(2.846050, abs=1e-6)


def test_plan_has_no_cross_join(spark):
    plan = hotspots.zscore_hotspots(_cells(spark, [1, 2, 30]))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
