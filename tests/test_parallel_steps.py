"""Independent steps of a build run at the same time."""

from threading import Barrier

import pytest
from kinsight.plans import household_erasure as erasure
from kinsight.session import together

WAIT = 60  # seconds until a step that runs alone gives up


def test_steps_meet_and_keep_their_order(spark):
    meeting = Barrier(3, timeout=WAIT)

    def step(i):
        meeting.wait()
        return i

    assert together(spark, *[lambda i=i: step(i) for i in range(3)]) == [0, 1, 2]


def test_an_error_is_raised_after_the_other_steps_have_ended(spark):
    meeting, ended = Barrier(2, timeout=WAIT), []

    def fails():
        meeting.wait()
        raise ValueError("first step")

    def ends():
        meeting.wait()
        ended.append(True)

    with pytest.raises(ValueError, match="first step"):
        together(spark, fails, ends)
    assert ended == [True]


def test_tables_are_erased_at_the_same_time(spark, tmp_path, monkeypatch):
    tables = {name: [str(tmp_path / name)] for name in ("first", "second")}
    for (path,) in tables.values():
        spark.createDataFrame([("a",), ("b",), ("b",)], "household_id string").write.parquet(path)
    meeting, delete = Barrier(2, timeout=WAIT), erasure.sinks.delete_rows

    def delete_rows(*args):
        meeting.wait()
        delete(*args)

    monkeypatch.setattr(erasure.sinks, "delete_rows", delete_rows)
    gone = spark.createDataFrame([("b",)], "household_id string")
    record = erasure.erase_households(spark, gone, tables, str(tmp_path / "erasure"), "request")
    assert sorted(map(tuple, record.collect())) == [("b", "first", 2), ("b", "second", 2)]
    assert [[r[0] for r in spark.read.parquet(path).collect()] for (path,) in tables.values()] == [["a"], ["a"]]
