"""Upkeep of the segment fact night by night, on small rows made up for the tests."""

import datetime as dt

import pytest

from kinsight.plans.segment_changes import SegmentLedger

N1, N2, N3 = (dt.date(2026, 6, d) for d in (1, 2, 3))
FEED = "segment_source string, identity string, id_type string, segment_id string"


@pytest.fixture(scope="module")
def bridge(spark):
    edges = [("1.1.1.1", "ip", "H1"), ("1.1.1.1", "ip", "H2"), ("ctv-1", "ctv", "H1"), ("ctv-1", "ctv", "H1")]
    return spark.createDataFrame(edges, "identity string, id_type string, household_id string")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_nights_apply_only_changes(spark, bridge, tmp_path):
    ledger = SegmentLedger(spark, str(tmp_path))
    persona = spark.createDataFrame([("H2", "A01", "persona")], "household_id string, segment_id string, segment_source string")

    def night(day, feed, first=None):
        return rows(ledger.apply(ledger.changed_feed_rows(spark.createDataFrame(feed, FEED), day), bridge, day, first))

    both = [("taxonomy", "1.1.1.1", "ip", "5"), ("taxonomy", "ctv-1", "ctv", "5"), ("device", "ctv-1", None, "Gym")]
    assert night(N1, both, persona) == [("H1", "5", "taxonomy", "added"), ("H1", "Gym", "device", "added"),
                                        ("H2", "5", "taxonomy", "added"), ("H2", "A01", "persona", "added")]
    # H1 keeps segment 5 through its TV; a night that is run again gives and stores the same.
    for _ in range(2):
        assert night(N2, both[1:]) == [("H2", "5", "taxonomy", "removed")]
        assert rows(ledger.fact(N2)) == [("H1", "5", "taxonomy"), ("H1", "Gym", "device"), ("H2", "A01", "persona")]
    assert night(N3, both[1:]) == []
    with pytest.raises(ValueError):
        night(N2, both)
    assert rows(ledger.fact(N1)) == [("H1", "5", "taxonomy"), ("H1", "Gym", "device"), ("H2", "5", "taxonomy"), ("H2", "A01", "persona")]
