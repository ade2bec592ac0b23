"""Nothing is stored when a check fails, and means are rounded once."""

from __future__ import annotations

import os

import pytest

from premiumlake.operators.rfm import overall_summary
from premiumlake.plans import build, common
from premiumlake.sources.sinks import Staged


def test_repeated_master_key_stores_no_dimension(spark, data_dir, monkeypatch):
    source = str(data_dir / "sf0.001")
    dims = common.dimensions(common.inputs_of(spark, source))
    agencies, key = dims.tables["agency"]
    dims.tables["agency"] = (agencies.union(agencies.limit(1)), key)
    monkeypatch.setattr(common, "dimensions", lambda inputs: dims)
    monkeypatch.setattr(build, "warehouse_area", lambda *_: os.path.join(
        spark.conf.get("spark.sql.warehouse.dir"), "unchecked"))
    with pytest.raises(Exception, match="dimension keys"):
        build.master_dimensions(spark, source)
    with pytest.raises(Exception, match="dimension keys"):
        build.write_fact(Staged(spark, build.warehouse_area(spark, source)), agencies, dims)
    assert not os.path.exists(build.warehouse_area(spark, source))


def test_mean_is_rounded_once(spark):
    # 12.34499975 on average: rounded to 6 decimals first it would become 12.35.
    scores = spark.range(40_000).selectExpr(
        "1 recency", "1L frequency", "cast(if(id < 20001, 12.34, 12.35) as decimal(18,2)) monetary")
    assert str(overall_summary(scores).first().monetary) == "12.34"
