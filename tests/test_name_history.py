"""Former names are kept with their months, and each fact row counts for the name valid then."""

from __future__ import annotations

from collections import Counter

import pytest

from premiumlake.operators.quality import ValidationError
from premiumlake.plans import name_history as names


def state(spark, **members):
    return spark.createDataFrame([("agency", code, name) for code, name in members.items()], "dimension string, code string, name string")


def versions(spark, area):
    return {tuple(r)[1:] for r in names.name_versions(names.read_published(spark, area, names.NAME_CHANGES)).collect()}


def test_states_taken_one_after_another(spark, tmp_path):
    area = str(tmp_path)
    names.take_members(spark, area, state(spark, a="x", b="y", c=None), "201001")
    for _ in range(2):  # the second time changes nothing
        names.take_members(spark, area, state(spark, a="x", b="Y", c=None, d="z"), "201012")
        assert versions(spark, area) == {("a", "x", "201001", None), ("b", "y", "201001", "201011"), ("b", "Y", "201012", None),
                                         ("c", None, "201001", None), ("d", "z", "201012", None)}
    names.take_members(spark, area, state(spark, b="y", c="w"), "201101")
    expected = {("a", "x", "201001", None), ("b", "y", "201001", "201011"), ("b", "Y", "201012", "201012"), ("b", "y", "201101", None),
                ("c", None, "201001", "201012"), ("c", "w", "201101", None), ("d", "z", "201012", None)}
    assert versions(spark, area) == expected
    with pytest.raises(ValueError, match="earlier"):
        names.take_members(spark, area, state(spark, a="v"), "201005")
    with pytest.raises(ValidationError):
        names.take_members(spark, area, state(spark, e="1").union(state(spark, e="2")), "201102")
    assert versions(spark, area) == expected


def test_fact_rows_count_for_the_name_of_their_month(spark):
    found = spark.createDataFrame([("agency", "a", "old", "201002", "201003"), ("agency", "a", "new", "201004", None),
                                   ("product", "1", "p", "201001", None)],
                                  "dimension string, code string, name string, valid_from string, valid_to string")
    fact = spark.createDataFrame([("201001", "A"), ("201002", "A "), ("201003", "A"), ("201003", "A"), ("201009", "A"), ("", "A")],
                                 "period string, agency_code string").selectExpr(
        "*", "'s' segment_code", "'g' geo_code", "'2' product_code")
    assert Counter((r.name, r.fact_rows) for r in names.count_fact_rows(found, fact).collect()) == Counter([("old", 3), ("new", 1), ("p", 0)])
