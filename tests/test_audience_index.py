"""Bitmaps, name search and reach sketches against joins, scans and exact counts."""

from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from kinsight import queries
from kinsight.operators import bitmaps, name_search, reach_sketches
from kinsight.plans.audience_index import build_audience_index


def ids(df):
    return sorted(r[0] for r in df.select("household_id").collect())


@pytest.fixture(scope="module")
def held():
    """Segments of each household, made up for these tests."""
    rng = Random(4)
    return {f"H{i}": {s for s in "abcd" if rng.random() < 0.4} for i in range(2000)}


@pytest.fixture(scope="module")
def fact(spark, held):
    rows = [(h, s, "taxonomy") for h, segments in held.items() for s in segments]
    return spark.createDataFrame(rows + rows[:50] + [(None, "a", "taxonomy")], "household_id string, segment_id string, segment_source string")


@pytest.fixture(scope="module")
def dictionary(spark):
    names = [("a", "Sports, Winter Sports"), ("b", "Automotive, Cars"), ("c", "Art"), ("d", None), ("e", "Ab")]
    return spark.createDataFrame([(i, "taxonomy", n) for i, n in names], "segment_id string, segment_source string, segment_name string")


def test_combinations_equal_those_of_sets(spark, fact, dictionary, held, tmp_path):
    index = build_audience_index(spark, fact, dictionary, str(tmp_path))

    def some(letters):
        return spark.createDataFrame([(s, "taxonomy") for s in letters], "segment_id string, segment_source string")

    for all_of, none_of in [("a", []), (["a", "b"], []), (["a", "bc"], ["d"]), (["ab"], ["c", "d"]), (["a", "x"], []), (["a"], ["x"])]:
        want = sorted(h for h, s in held.items() if all(s & set(x) for x in all_of) and not any(s & set(x) for x in none_of))
        sides = [some(x) for x in all_of], [some(x) for x in none_of]
        assert ids(index.households(*sides)) == want
        assert index.size(*sides) == len(want)


def test_households_keep_their_numbers(spark, monkeypatch):
    # Small blocks, so that some hold more than one bitmap takes.
    monkeypatch.setattr(bitmaps, "BITS", 64)
    monkeypatch.setattr(bitmaps, "FILL", 60)
    old = spark.range(1000).select(F.concat(F.lit("H"), "id").alias("household_id"))
    first = bitmaps.numbered_households(old)
    numbers = {r.household_id: r.number for r in first.collect()}
    assert len(set(numbers.values())) == 1000 and min(numbers.values()) >= 1
    grown = spark.range(500, 1500).select(F.concat(F.lit("H"), "id").alias("household_id"))
    later = {r.household_id: r.number for r in bitmaps.numbered_households(grown, first).collect()}
    assert len(later) == len(set(later.values())) == 1500
    assert numbers.items() <= later.items()


def test_name_search_finds_what_a_scan_finds(spark, dictionary, sf001):
    index = name_search.name_index(dictionary)
    assert [r.segment_id for r in name_search.search_names(index, "SPORT").collect()] == ["a"]
    assert [(r.segment_id, r.contains) for r in name_search.search_names(index, "automotve").collect()] == [("b", False)]
    assert name_search.search_names(index, "zzz").count() == 0
    with pytest.raises(ValueError):
        name_search.search_names(index, "ar")
    real = queries.Model(spark, sf001).dictionary
    scan = real.where(F.lower("segment_name").contains("sport")).select("segment_id", "segment_source").distinct()
    found = name_search.search_names(name_search.name_index(real), "sport").where("contains").select("segment_id", "segment_source")
    assert sorted(map(tuple, found.distinct().collect())) == sorted(map(tuple, scan.collect()))
    near = queries.segment_name_search(spark, sf001).where("rank <= 3").collect()
    assert near and all("automotive" in r.segment_name.lower() for r in near)


def test_sketches_subtract_and_intersect_within_two_percent(spark):
    # Ranges of made-up households, well beyond what a sketch counts exactly.
    reached = {"A": (0, 300_000), "B": (100_000, 350_000), "C": (340_000, 400_000)}
    rows = spark.range(0)
    for name, (low, high) in reached.items():
        part = spark.range(low, high).select(F.lit(name).alias("campaign_id"), F.concat(F.lit("H"), "id").alias("household_id"),
                                             F.date_add(F.lit("2026-06-01").cast("date"), (F.col("id") % 3).cast("int")).alias("event_date"))
        rows = part if name == "A" else rows.unionByName(part)
    campaigns = reach_sketches.campaign_sketches(reach_sketches.daily_sketches(rows))
    got = {(r.campaign_id, r.other_campaign_id): r for r in reach_sketches.shared_reach(campaigns).collect()}
    sets = {k: set(range(*v)) for k, v in reached.items()}
    for a, b in permutations(reached, 2):
        slack = 0.02 * len(sets[a] | sets[b])
        assert abs(got[a, b].shared - len(sets[a] & sets[b])) <= slack
        assert abs(got[a, b].only_here - len(sets[a] - sets[b])) <= slack
    steps = [(r.campaign_id, r.added, r.total) for r in reach_sketches.incremental_reach(campaigns).orderBy("rank").collect()]
    for (name, added, total), (want, new, all_) in zip(steps, [("A", 300_000, 300_000), ("B", 50_000, 350_000), ("C", 50_000, 400_000)]):
        assert name == want and abs(added - new) <= 0.02 * all_ and abs(total - all_) <= 0.02 * all_


def test_shared_reach_of_the_log(spark, sf0001):
    reach = [tuple(r) for r in queries.Model(spark, sf0001).reach.select("campaign_id", "household_id").distinct().collect()]
    sets = {}
    for campaign, household in reach:
        sets.setdefault(campaign, set()).add(household)
    want = {(a, b, len(sets[a]), len(sets[a] & sets[b]), len(sets[a] - sets[b])) for a, b in permutations(filter(None, sets), 2)}
    assert {tuple(r) for r in queries.campaign_shared_reach(spark, sf0001).collect()} == want
