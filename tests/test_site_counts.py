"""Running counts equal a recount, however the files come and wherever a run stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff
from roadwatch.plans.inputs import raw_violations
from roadwatch.plans.reference_sql import reference_sql
from roadwatch.plans.site_counts import SiteCounts


@pytest.mark.parametrize("backwards", [False, True])
def test_counts_follow_corrections(spark, odd_dir, scratch, monkeypatch, backwards):
    raw = raw_violations(spark, odd_dir)
    part = F.crc32(F.col("source_file").cast("binary")) % 3
    counts = SiteCounts(spark, f"{scratch}/counts")
    for last in (2, 1) if backwards else (0, 1):
        counts.refresh(raw.where(part == last))
    before = sorted(map(str, counts.table().collect()))

    def stop(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(counts.versions, "commit", stop)
        counts.refresh(raw)
    assert sorted(map(str, counts.table().collect())) == before
    for _ in range(2):
        counts.refresh(raw)
        assert diff(counts.table(), reference_sql("current_site_day_counts"), odd_dir) is None
