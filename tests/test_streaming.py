"""Streaming jobs over made-up files that arrive one after another."""

from __future__ import annotations

from premiumlake.config import POLICIES
from premiumlake.streaming import ingest


def test_a_corrected_file_without_accepted_rows_replaces_the_first(spark, tmp_path):
    target = ingest.StreamTarget(area=str(tmp_path / "area"), checkpoint=str(tmp_path / "progress"))
    landing = tmp_path / "landing"
    landing.mkdir()
    good = "0000000001;201011;0001;01;PEN;01/01/2010;;10.00;100.00;1.00"
    totals = []
    # Made-up policy files: the corrected one holds a single line, with too few fields.
    for name, line in ((f"{POLICIES.prefix}201011_r001.csv", good), (f"{POLICIES.prefix}201011_r001_v2.csv", "1;201011")):
        (landing / name).write_text(";".join(POLICIES.fields) + "\r\n" + line + "\r\n")
        ingest.premium_from_new_files(ingest.read_drops(spark, str(landing)), target)
        totals.append([(r.period, str(r.premium)) for r in ingest.monthly_premium_totals(spark, target).collect()])
    assert totals == [[("201011", "10.00")], []]


def test_corrections_change_totals_by_their_difference_in_any_order(spark, tmp_path):
    target = ingest.StreamTarget(area=str(tmp_path / "area"), checkpoint=str(tmp_path / "progress"))
    landing = tmp_path / "landing"
    landing.mkdir()

    def arrive(name, *premiums):
        # Made-up policy lines of one customer.
        lines = [f"0000000001;{month};0001;01;{currency};01/01/2010;;{premium};100.00;1.00" for month, currency, premium in premiums]
        (landing / f"{POLICIES.prefix}201011_{name}.csv").write_text("\r\n".join([";".join(POLICIES.fields), *lines, ""]))
        ingest.premium_from_new_files(ingest.read_drops(spark, str(landing)), target)
        return {r.period: str(r.premium) for r in ingest.monthly_premium_totals(spark, target).collect()}

    assert arrive("r001", ("201011", "PEN", "10.00"), ("201011", "PEN", "10.00"), ("201012", "USD", "1.00")) == \
        {"201011": "20.00", "201012": "3.79"}
    assert arrive("r002_v2", ("201011", "PEN", "5.00")) == {"201011": "25.00", "201012": "3.79"}
    assert arrive("r002", ("201011", "PEN", "99.00")) == {"201011": "25.00", "201012": "3.79"}
    assert arrive("r001_v2", ("201011", "PEN", "12.00")) == {"201011": "17.00"}
    assert arrive("r003", ("201012", "PEN", "")) == {"201011": "17.00", "201012": "0.00"}
    assert arrive("r003_v2") == {"201011": "17.00"}  # a header alone
    changes = ingest.read_committed(spark, target.area, ingest.CHANGES, ingest.CHANGE_SCHEMA)
    assert {str(r.premium) for r in changes.collect()} >= {"-8.0000", "-3.7900"}
