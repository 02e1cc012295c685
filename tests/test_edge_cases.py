"""Hand-worked cases for the rules that are easy to get wrong.

All ids, addresses and codes below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from kinsight.functions.decode import normalize_name
from kinsight.operators import attribution as att
from kinsight.operators import audiences as aud
from kinsight.operators import identity as idn
from kinsight.operators import profiles as prof
from kinsight.operators import segments as seg
from kinsight.operators import taxonomy as tax
from kinsight.sources.tables import AD_IMPRESSIONS, CONSUMER_PROFILES, ID_LINKS, SEGMENT_TAXONOMY

D = dt.date(2026, 6, 10)
T0 = dt.datetime(2026, 6, 10, 12, 0, 0)


def links(spark, rows):
    return spark.createDataFrame(rows, ID_LINKS)


def profiles(spark, rows):
    """rows: (person_id, state_code, extra dict)."""
    cols = CONSUMER_PROFILES.fieldNames()
    data = []
    for pid, state, extra in rows:
        r = {c: None for c in cols}
        r.update(person_id=pid, state_code=state, **extra)
        data.append(tuple(r[c] for c in cols))
    return spark.createDataFrame(data, CONSUMER_PROFILES)


def impressions(spark, rows):
    """rows: (transaction_id, ip, device, state[, campaign, event_date, delivered_at])."""
    out = []
    for r in rows:
        tx, ip, dev, st = r[:4]
        camp = r[4] if len(r) > 4 else "LC00001"
        ed = r[5] if len(r) > 5 else D
        da = r[6] if len(r) > 6 else T0
        out.append((tx, "AU1", T0, T0, ip, dev, "CTV", camp, "PL1", "CR1", 30, Decimal("0.01"), 0.1,
                    "Town", st, "00000", "US", "site", "ua", ["t1"], da, ed))
    return spark.createDataFrame(out, AD_IMPRESSIONS)


def test_ip_beats_device_and_state_breaks_ties(spark):
    il = links(spark, [
        ("H2", "P2", "10.0.0.1", "ip"), ("H3", "P3", "10.0.0.1", "ip"),
        ("H1", "P1", "DEV-A", "idfa"),
    ])
    pr = profiles(spark, [("P1", "NY", {}), ("P2", "CA", {}), ("P3", "NY", {})])
    spine = prof.household_spine(il, pr, D, ["household_id", "state"])
    bridge = idn.identity_bridge(il)
    imp = impressions(spark, [
        ("t1", "10.0.0.1", "DEV-A", "ny"),   # IP tier; H3 is in-state, beats smaller H2
        ("t2", "10.0.0.1", None, "tx"),     # IP tier, no state match: smallest id H2
        ("t3", "10.9.9.9", "DEV-A", "ca"),  # device tier only
        ("t4", "10.9.9.9", "10.0.0.1", "ny"),  # an IP text in device_id never matches an ip edge
        (None, "10.0.0.1", None, "ny"),     # NULL transaction dropped
    ])
    got = {r.transaction_id: (r.household_id, r.match_tier)
           for r in att.impression_resolution(imp, bridge, spine).collect()}
    assert got == {"t1": ("H3", "ip"), "t2": ("H2", "ip"), "t3": ("H1", "device")}


def test_candidates_pool_all_rows_of_a_transaction(spark):
    il = links(spark, [("H5", "P5", "10.0.0.5", "ip"), ("H1", "P1", "DEV-B", "ctv")])
    pr = profiles(spark, [("P1", "NY", {}), ("P5", "NY", {})])
    spine = prof.household_spine(il, pr, D, ["household_id", "state"])
    imp = impressions(spark, [("t1", None, "DEV-B", "ny"), ("t1", "10.0.0.5", None, "ny")])
    rows = att.impression_resolution(imp, idn.identity_bridge(il), spine).collect()
    assert [(r.household_id, r.match_tier) for r in rows] == [("H5", "ip")]


def test_household_ids_compare_as_binary_strings(spark):
    il = links(spark, [("h1", "P1", "10.0.0.1", "ip"), ("H9", "P9", "10.0.0.1", "ip")])
    pr = profiles(spark, [])
    spine = prof.household_spine(il, pr, D, ["household_id", "state"])
    imp = impressions(spark, [("t1", "10.0.0.1", None, None)])
    rows = att.impression_resolution(imp, idn.identity_bridge(il), spine).collect()
    assert rows[0].household_id == "H9"  # 'H' sorts before 'h'


def test_conversion_device_first_ip_fallback_and_null_partner_first(spark):
    il = links(spark, [
        ("H1", "P1", "MAID-1", "aaid"), ("H2", "P2", "10.0.0.2", "ip"), ("H3", "P3", "10.0.0.2", "ip"),
    ])
    bridge = idn.identity_bridge(il)
    conv = spark.createDataFrame([
        ("MAID-1", "10.0.0.2", "C1", "LM-0002", T0),  # device match: IP ignored for this row
        ("MAID-X", "10.0.0.2", "C1", "LM-0001", T0),  # no device match: IP fallback
        ("MAID-1", None, "C1", None, T0),            # NULL partner sorts first
        ("MAID-1", None, None, "LM-0003", T0),       # NULL campaign is its own group
    ], "maid string, ip string, campaign_id string, partner_campaign_id string, converted_at timestamp")
    got = {(r.household_id, r.campaign_id): (r.partner_campaign_id, r.match_priority)
           for r in att.conversion_resolution(conv, bridge).collect()}
    assert got == {
        ("H1", "C1"): (None, 1),
        ("H2", "C1"): ("LM-0001", 2),
        ("H3", "C1"): ("LM-0001", 2),
        ("H1", None): ("LM-0003", 1),
    }


def test_exposure_flag_has_no_time_window_and_null_campaign_never_converts(spark):
    il = links(spark, [("H1", "P1", "10.0.0.1", "ip"), ("H1", "P1", "MAID-1", "idfa")])
    spine = prof.household_spine(il, profiles(spark, []), D, ["household_id", "state"])
    bridge = idn.identity_bridge(il)
    conv = spark.createDataFrame([("MAID-1", None, "C1", "LM-1", T0)],
                                 "maid string, ip string, campaign_id string, partner_campaign_id string, "
                                 "converted_at timestamp")
    imp = impressions(spark, [("t1", "10.0.0.1", None, None, "C1"), ("t2", "10.0.0.1", None, None, None)])
    got = {r.transaction_id: (r.has_conversion, r.partner_campaign_id)
           for r in att.campaign_exposure(imp, conv, bridge, spine).collect()}
    assert got == {"t1": (True, "LM-1"), "t2": (False, None)}


def test_spine_without_profile_gives_empty_lists_and_zero_indicators(spark):
    il = links(spark, [("H1", "P9", "x", "email_sha256"), ("H1", "P1", "10.0.0.1", "ip")])
    pr = profiles(spark, [("P9", "NY", {"kid_0_3": "A"})])  # not the representative (P1 < P9)
    row = prof.household_spine(il, pr, D).collect()[0]
    assert row.person_id == "P1"
    assert (row.child_age_group, row.presence_of_children, row.gender, row.state) == ("", 0, None, None)


def test_spine_decoders(spark):
    il = links(spark, [("H1", "P1", None, "ip")])
    pr = profiles(spark, [("P1", "", {
        "sex_male": "Y", "sex_female": "Y", "p2_gender": "F",
        "age_18_49": "Y", "age_75_plus": "Y",
        "ethnic_1": "", "ethnic_2": "B",
        "income_code": "Q", "net_worth_code": "H",
        "kid_two_plus": "A", "kid_one": "A", "kid_teen": "Y",
        "int_reading": "A", "int_cooking": "A", "veh_suv": "A",
        "is_married": "Y", "is_single": "Y",
    })])
    r = prof.household_spine(il, pr, D).collect()[0]
    assert r.gender == "F"                       # both flags set: fall back to the second person
    assert (r.age, r.age_bucket) == (80, 7)      # 75_plus comes before 18_49
    assert r.ethnicity_code is None              # a blank first slot does not fall through
    assert (r.income_range, r.income) == ("Q", None)
    assert (r.net_worth, r.net_worth_bucket) == (87500, "F")
    assert (r.number_of_children, r.presence_of_children, r.child_age_group) == ("2+", 1, "")
    assert (r.interests_general, r.interests_reading) == ("reading,cooking", "reading")
    assert r.vehicle_styles == ""                # vehicle yes is 'Y' only
    assert r.marital_status == "Married"
    assert r.state == ""


def test_repeated_profile_rows_repeat_the_household(spark):
    il = links(spark, [("H1", "P1", None, "ip")])
    pr = profiles(spark, [("P1", "NY", {}), ("P1", "NY", {})])
    assert prof.household_spine(il, pr, D).count() == 2


def test_normalize_name_order_of_steps(spark):
    df = spark.createDataFrame([("A - B",), ("News / Weather",), ("R&B",), ("",), ("x\t/\ty",)], "n string")
    got = [r[0] for r in df.select(normalize_name("n")).collect()]
    assert got == ["a---b", "news-/-weather", "randb", "", "x/y"]


def test_taxonomy_levels_depth_and_edges(spark):
    taxo = spark.createDataFrame([
        (1, "Auto", None), (2, "Auto > Cars", "d"), (3, "Auto > Cars > A > B > C > D", None),
        (4, "Auto >  Vans", None), (5, "Travel > Air > Deals", None), (6, None, None),
        (7, "Auto > Cars", None), (8, "A_to > x", None), (9, "A%to", None),
    ], SEGMENT_TAXONOMY)
    meta = tax.taxonomy_metadata(taxo)
    nodes = {r.segment: r for r in tax.metadata_nodes(meta).collect()}
    assert "6" not in nodes
    assert (nodes["3"].depth, nodes["3"].l5) == (6, "C")
    assert nodes["4"].l2 == " Vans"
    edges = {(r.parent_segment, r.child_segment) for r in tax.metadata_edges(meta).collect()}
    assert edges == {("1", "2"), ("1", "7"), ("1", "4")}  # no edge across the missing 'Travel > Air'
    closure = {(r.segment_id, r.ancestor_id, r.distance) for r in tax.ancestor_closure(tax.metadata_nodes(meta)).collect()}
    assert closure == {("2", "1", 1), ("7", "1", 1), ("4", "1", 1)}


def test_active_status_is_case_sensitive_prefix(spark):
    m = spark.createDataFrame([("i", "ip", 1, s) for s in ["true", "true_recent", "True", "TRUE", "false", None]],
                              "identity string, id_type string, segment bigint, active_status string")
    assert sorted(r.active_status for r in seg.active(m).collect()) == ["true", "true_recent"]


def test_leaf_filter_is_one_level_deep(spark):
    taxo = spark.createDataFrame([(1, "Cat", None), (2, "Cat > A", None), (3, "Cat > A > B", None)],
                                 SEGMENT_TAXONOMY)
    meta = tax.taxonomy_metadata(taxo)
    members = spark.createDataFrame(
        [("i1", "ip", 1, "false"), ("i1", "ip", 3, None), ("i2", "ip", 2, None), ("i2", "ip", 3, None)],
        "identity string, id_type string, segment bigint, active_status string")
    bridge = idn.identity_bridge(links(spark, [("H1", "P1", "i1", "ip"), ("H2", "P2", "i2", "ip")]))
    got = {(r.household_id, r.segment_id) for r in
           seg.category_leaf_memberships(members, meta, bridge, "Cat").collect()}
    # i1 keeps 1 (holds only a grandchild); i2 drops 2 because it holds child 3.
    assert got == {("H1", "1"), ("H1", "3"), ("H2", "3")}


def test_audience_exclude_ignores_nulls(spark):
    a = spark.createDataFrame([("H1",), ("H2",), (None,)], "household_id string")
    b = spark.createDataFrame([("H2",), (None,)], "household_id string")
    got = {r.household_id for r in aud.audience_exclude(a, b).collect()}
    assert got == {"H1", None}


def test_category_overlap_matches_pairwise_count(spark):
    members = spark.createDataFrame(
        [("H1", "A"), ("H1", "B"), ("H1", "C"), ("H2", "A"), ("H2", "B"), ("H3", "C")],
        "household_id string, category string")
    got = {(r.category_a, r.category_b): (r.shared_households, round(r.jaccard, 6))
           for r in aud.category_overlap_matrix(members).collect()}
    assert got == {("A", "B"): (2, 1.0), ("A", "C"): (1, round(1 / 3, 6)), ("B", "C"): (1, round(1 / 3, 6))}


def test_identity_bridge_keeps_values_exactly(spark):
    il = links(spark, [("H1", "P1", "10.0.0.1 ", "ip"), ("H1", "P1", "10.0.0.1", "IP"),
                       ("H1", "P1", None, "ctv"), ("H1", "P1", None, "ctv")])
    got = {(r.identity, r.id_type) for r in idn.identity_bridge(il).collect()}
    assert got == {(None, "ctv"), ("10.0.0.1 ", "ip")}
    assert idn.identity_bridge(il).count() == 2


def test_seed_loads_with_declared_schema(spark, tmp_path):
    from kinsight.sources.tables import PERSONA_CODES, load_seed
    path = tmp_path / "seed.csv"
    path.write_text("persona_code,persona_name\nA01,Made Up Persona\nB02,\n")
    rows = load_seed(spark, str(path), PERSONA_CODES).collect()
    assert [tuple(r) for r in rows] == [("A01", "Made Up Persona"), ("B02", None)]


def test_describe_segments_joins_on_id_and_source(spark):
    fact = spark.createDataFrame([("H1", "7", "ip"), ("H1", "7", "device")],
                                 "household_id string, segment_id string, segment_source string")
    cols = ", ".join(f"{c} string" for c in seg.DICTIONARY_COLUMNS)
    dictionary = spark.createDataFrame([("7", "news", None, None, None, None, None, None, "ip")], cols)
    got = {(r.segment_source, r.segment_name) for r in seg.describe_segments(fact, dictionary).collect()}
    assert got == {("ip", "news"), ("device", None)}


def test_worked_attribution_example(spark):
    # Household states: H1 NY, H2 CA, H3 none.
    il = links(spark, [
        ("H1", "P1", "ip1", "ip"), ("H2", "P2", "ip1", "ip"), ("H3", "P3", "ip2", "ip"),
        ("H3", "P3", "d1", "ctv"), ("H1", "P1", "d2", "idfa"), ("H2", "P2", "d2", "aaid"),
    ])
    pr = profiles(spark, [("P1", "NY", {}), ("P2", "CA", {}), ("P3", None, {})])
    spine = prof.household_spine(il, pr, D, ["household_id", "state"])
    bridge = idn.identity_bridge(il)
    conv = spark.createDataFrame([
        ("d1", "ip1", "C1", "L9", T0), ("d9", "ip2", "C1", "L1", T0),
        (None, "ip1", "C2", "L5", T0), (None, "ip1", "C2", "L4", T0),
    ], "maid string, ip string, campaign_id string, partner_campaign_id string, converted_at timestamp")
    imp = impressions(spark, [
        ("t1", "ip1", None, "ca", "C1"), ("t2", "ip1", None, "tx", "C1"), ("t3", "ip2", "d2", "ny", "C1"),
        ("t4", "ip9", "d2", "ca", "C2"), ("t5", None, "ip1", "ny", "C1"), ("t6", "ip1", None, None, None),
        ("t7", "ip2", None, "ny", "C2"),
    ])
    got = {r.transaction_id: (r.household_id, r.has_conversion, r.partner_campaign_id)
           for r in att.campaign_exposure(imp, conv, bridge, spine).collect()}
    assert got == {
        "t1": ("H2", False, None), "t2": ("H1", False, None), "t3": ("H3", True, "L9"),
        "t4": ("H2", True, "L4"), "t6": ("H1", False, None), "t7": ("H3", False, None),
    }
    pairs = {(r.household_id, r.campaign_id): (r.partner_campaign_id, r.match_priority)
             for r in att.conversion_resolution(conv, bridge).collect()}
    assert pairs == {("H3", "C1"): ("L9", 1), ("H1", "C2"): ("L4", 2), ("H2", "C2"): ("L4", 2)}


def test_one_fact_row_when_two_id_types_reach_a_segment(spark):
    taxo = spark.createDataFrame([(5, "Cat > A", None), (4, "Cat", None)], SEGMENT_TAXONOMY)
    meta = tax.taxonomy_metadata(taxo)
    members = spark.createDataFrame([("ip1", "ip", 5, "true"), ("tv1", "ctv", 5, "true")],
                                    "identity string, id_type string, segment bigint, active_status string")
    bridge = idn.identity_bridge(links(spark, [("H1", "P1", "ip1", "ip"), ("H1", "P1", "tv1", "ctv")]))
    per_type = seg.taxonomy_memberships(members, meta, bridge)
    assert per_type.count() == 2
    empty = spark.createDataFrame([], "household_id string, segment_id string, segment_source string")
    fact = seg.household_segments(per_type, empty, empty, empty)
    assert [tuple(r) for r in fact.collect()] == [("H1", "5", "taxonomy")]
