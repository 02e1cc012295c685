"""Impression and conversion resolution, and the exposure table.

Impressions go to exactly one household: any IP match beats any device
match; within a tier a household in the impression's state wins, then the
smallest household id. Conversions go to every household that shares the
identity: device first, IP only for rows whose device matches nothing.

Scale design
------------
The bridge is pre-aggregated into one lookup row per identity holding the
smallest household overall and a small map state -> smallest household. A
shared identity (a carrier address linked to many households) therefore costs
one lookup row, and impressions are never fanned out into candidate pairs.
The lookup joins and the conversion flags run on a narrow projection of the
log; the wide log rows are shuffled once, by transaction, to pick the row that
carries the winner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinsight.sources.tables import IMPRESSION_COLUMNS

IP_TIER, DEVICE_TIER = 0, 1
TIER_NAMES = {IP_TIER: "ip", DEVICE_TIER: "device"}



def household_states(spine: DataFrame) -> DataFrame:
    """(household_id, state) of the spine; repeated spine rows collapse."""
    return spine.select("household_id", "state").distinct()


def candidate_lookup(bridge: DataFrame, states: DataFrame, ip: bool) -> DataFrame:
    """Per identity: the smallest household, and per state the smallest household.

    Columns: identity, best_any, best_by_state (map<state, household>). The
    map holds at most one entry per distinct state value, so it stays small
    even for an identity linked to every household.
    """
    edges = bridge.where(F.col("identity").isNotNull())
    edges = edges.where(F.col("id_type") == "ip") if ip else edges.where(F.col("id_type") != "ip")
    per_state = (
        edges.select("identity", "household_id")
        .join(states, "household_id", "left")
        .groupBy("identity", "state")
        .agg(F.min("household_id").alias("hh"))
    )
    return per_state.groupBy("identity").agg(
        F.min("hh").alias("best_any"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("state").isNotNull(), F.struct("state", "hh")))
        ).alias("best_by_state"),
    )


def resolution_lookups(bridge: DataFrame, spine: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The IP and device candidate lookups, keyed by the log's column names.

    A nightly job builds them once and reuses the stored copies per batch.
    """
    states = household_states(spine)
    ip_lookup = candidate_lookup(bridge, states, ip=True).select(
        F.col("identity").alias("ip_address"),
        F.col("best_any").alias("ip_any"), F.col("best_by_state").alias("ip_by_state"))
    dev_lookup = candidate_lookup(bridge, states, ip=False).select(
        F.col("identity").alias("device_id"),
        F.col("best_any").alias("dev_any"), F.col("best_by_state").alias("dev_by_state"))
    return ip_lookup, dev_lookup


def resolve_transactions(impressions: DataFrame, bridge: DataFrame, spine: DataFrame,
                         lookups: tuple[DataFrame, DataFrame] | None = None,
                         by: Sequence[str] = ("transaction_id",),
                         conversions_resolved: DataFrame | None = None) -> DataFrame:
    """Winner of every transaction, computed on narrow columns.

    One row per non-NULL transaction_id with columns transaction_id, win
    (struct tier, miss, hh, campaign_id, event_date, ip, dev, st; NULL when
    no candidate), ip_min and dev_min (smallest candidate household of each
    tier, for diagnostics). With more columns in ``by`` there is a winner for
    each of their values. With ``conversions_resolved`` (one row per household
    and campaign) win also has partner and conv, NULL where the winner has no
    conversion, and transactions without a candidate are left out. They are
    joined before the transactions are grouped, which leaves the winners
    partitioned by transaction for later joins.
    """
    ip_lookup, dev_lookup = lookups or resolution_lookups(bridge, spine)
    more = [c for c in by if c not in ("transaction_id", "event_date")]

    probes = (
        impressions.where(F.col("transaction_id").isNotNull())
        .select("transaction_id", "ip_address", "device_id",
                F.upper("visitor_state_province").alias("_st"), "campaign_id", "event_date", *more)
        .join(ip_lookup, "ip_address", "left")
        .join(dev_lookup, "device_id", "left")
    )
    # A row's candidate: the IP tier when its address has IP edges, else the
    # device tier; within the tier the in-state household if any, else the
    # smallest. Kept as three plain columns so each expression is built once.
    ip_state = F.try_element_at(F.col("ip_by_state"), F.col("_st"))
    dev_state = F.try_element_at(F.col("dev_by_state"), F.col("_st"))
    has_ip, has_dev = F.col("ip_any").isNotNull(), F.col("dev_any").isNotNull()
    probes = probes.select(
        "transaction_id", "ip_address", "device_id", "_st", "campaign_id", "event_date", *more,
        "ip_any", "dev_any",
        F.when(has_ip, F.lit(IP_TIER)).when(has_dev, F.lit(DEVICE_TIER)).alias("_tier"),
        F.when(has_ip, F.when(ip_state.isNotNull(), 0).otherwise(1))
        .when(has_dev, F.when(dev_state.isNotNull(), 0).otherwise(1)).alias("_miss"),
        F.when(has_ip, F.coalesce(ip_state, F.col("ip_any")))
        .otherwise(F.coalesce(dev_state, F.col("dev_any"))).alias("_hh"),
    )
    flags = []
    if conversions_resolved is not None:
        flags = ["partner", "conv"]
        probes = probes.where(F.col("_tier").isNotNull()).join(conversions_resolved.select(
            F.col("household_id").alias("_hh"), "campaign_id", F.col("partner_campaign_id").alias("partner"),
            F.lit(True).alias("conv")), ["_hh", "campaign_id"], "left")
    win = F.when(
        F.col("_tier").isNotNull(),
        F.struct(
            F.col("_tier").alias("tier"), F.col("_miss").alias("miss"), F.col("_hh").alias("hh"),
            F.col("campaign_id"), F.col("event_date"),
            F.col("ip_address").alias("ip"), F.col("device_id").alias("dev"), F.col("_st").alias("st"), *flags,
        ),
    )
    return probes.groupBy(*by).agg(
        F.min(win).alias("win"),
        F.min("ip_any").alias("ip_min"),
        F.min("dev_any").alias("dev_min"),
    )


def _tier_name(col):
    return F.when(col == IP_TIER, F.lit("ip")).when(col == DEVICE_TIER, F.lit("device"))


def impression_resolution(impressions: DataFrame, bridge: DataFrame, spine: DataFrame) -> DataFrame:
    """One row per resolved transaction: household, tier, campaign and event date."""
    return (
        resolve_transactions(impressions, bridge, spine)
        .where(F.col("win").isNotNull())
        .select(
            "transaction_id",
            F.col("win.hh").alias("household_id"),
            _tier_name(F.col("win.tier")).alias("match_tier"),
            F.col("win.campaign_id").alias("campaign_id"),
            F.col("win.event_date").alias("event_date"),
        )
    )


def impression_match_breakdown(impressions: DataFrame, bridge: DataFrame, spine: DataFrame,
                               spark) -> DataFrame:
    """Transactions per outcome (ip, device, dropped) and state overrides."""
    res = resolve_transactions(impressions, bridge, spine)
    outcome = F.coalesce(_tier_name(F.col("win.tier")), F.lit("dropped"))
    tier_min = F.when(F.col("win.tier") == IP_TIER, F.col("ip_min")).otherwise(F.col("dev_min"))
    override = F.col("win").isNotNull() & (F.col("win.hh") != tier_min)
    counts = res.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(override).alias("state_overrides"))
    outcomes = spark.createDataFrame([("ip",), ("device",), ("dropped",)], "outcome string")
    return outcomes.join(counts, "outcome", "left").select(
        "outcome",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("state_overrides", F.lit(0)).cast("bigint").alias("state_overrides"),
    )


def campaign_state_match(impressions: DataFrame, bridge: DataFrame, spine: DataFrame) -> DataFrame:
    """Per campaign: resolved transactions, how many by each tier, and the share
    whose winning household is in the impression's state.

    A low in-state share flags campaigns whose traffic comes from shared or
    roaming addresses, where the state tie-break decides little.
    """
    res = resolve_transactions(impressions, bridge, spine).where(F.col("win").isNotNull())
    per = res.groupBy(F.col("win.campaign_id").alias("campaign_id")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("win.tier") == IP_TIER).alias("ip_matched"),
        F.count_if(F.col("win.tier") == DEVICE_TIER).alias("device_matched"),
        F.count_if(F.col("win.miss") == 0).alias("in_state"),
    )
    return per.withColumn("in_state_share", (F.col("in_state") / F.col("transactions")).cast("double"))


def resolved_impression_rows(impressions: DataFrame, bridge: DataFrame, spine: DataFrame,
                             lookups: tuple[DataFrame, DataFrame] | None = None,
                             columns: Sequence[str] = IMPRESSION_COLUMNS,
                             conversions_resolved: DataFrame | None = None,
                             by: Sequence[str] = ("transaction_id",), ranked: bool = False,
                             marks: DataFrame | None = None) -> DataFrame:
    """Full log row of each resolved transaction, plus household_id.

    With ``conversions_resolved`` the rows are flagged as by
    :func:`flag_conversions`, on the narrow winners. With more columns in
    ``by`` each of their values has its own row, and ``ranked`` adds the match
    tier and state miss by which :func:`best_rows` compares such rows.
    ``marks`` adds its columns by transaction, NULL where it has none.

    ``columns`` are the log columns to return. The pick compares columns only
    up to the last of them, which gives them the same values, and the wide
    columns behind it are never read.

    The wide rows are shuffled once, by transaction, and joined to the
    narrow winners. Among rows yielding the winner, the smallest
    (campaign_id, event_date, ip_address, device_id, state) with NULLs first
    is taken, then the earliest delivered copy, remaining ties broken by
    the other columns in order so the pick is deterministic.
    """
    winners = resolve_transactions(impressions, bridge, spine, lookups, by, conversions_resolved).where(F.col("win").isNotNull())
    # What the winner gives its row, by the name it gets there.
    carried, flags = {"household_id": "_hh"}, []
    if conversions_resolved is not None:
        flags = [F.col("win.partner").alias("_partner"), F.coalesce("win.conv", F.lit(False)).alias("_conv")]
        carried |= {"partner_campaign_id": "_partner", "has_conversion": "_conv"}
    winners = winners.select(
        *by, F.col("win.tier").alias("_tier"), F.col("win.miss").alias("_miss"),
        F.col("win.hh").alias("_hh"), F.col("win.ip").alias("_wip"),
        F.col("win.dev").alias("_wdev"), F.col("win.st").alias("_wst"),
        F.col("win.campaign_id").alias("_wcamp"), F.col("win.event_date").alias("_wdate"), *flags)
    if ranked:
        carried |= {"_tier": "_tier", "_miss": "_miss"}
    if marks is not None:
        winners = winners.join(marks, "transaction_id", "left")
        carried |= {c: c for c in marks.columns if c != "transaction_id"}
    rows = impressions.where(F.col("transaction_id").isNotNull())
    # Join on the transaction alone so the join and the window below share one
    # hash partitioning; the winning-probe match is an ordering key, not a join
    # key, so matching rows sort first within their transaction.
    joined = rows.join(winners, list(by))
    match = (
        F.col("ip_address").eqNullSafe(F.col("_wip"))
        & F.col("device_id").eqNullSafe(F.col("_wdev"))
        & F.upper(F.col("visitor_state_province")).eqNullSafe(F.col("_wst"))
        & F.col("campaign_id").eqNullSafe(F.col("_wcamp"))
        & F.col("event_date").eqNullSafe(F.col("_wdate"))
    )
    rest = [c for c in IMPRESSION_COLUMNS if c not in ("transaction_id", "delivered_at")]
    rest = rest[:1 + max((i for i, c in enumerate(rest) if c in columns), default=-1)]
    # One row per transaction by a partially aggregated minimum: rows carrying
    # the winning probe first, then the earliest delivery, then the other
    # columns. Map-side partial aggregation reduces any pile of copies of one
    # transaction before its final merge, so a hot transaction split by AQE's
    # skew handling never lands whole in one task.
    ordered = F.struct(
        (~match).cast("int").alias("_nomatch"), F.col("delivered_at"),
        *[F.col(c) for c in rest], *carried.values(),
    )
    picked = joined.groupBy(*by).agg(F.min(ordered).alias("_p"))
    return picked.select(
        *[F.col(f"_p.{c}").alias(name) for name, c in carried.items()],
        *[F.col("transaction_id") if c == "transaction_id" else F.col(f"_p.{c}").alias(c)
          for c in IMPRESSION_COLUMNS if c in columns],
    )


def row_order(columns: Sequence[str]) -> Column:
    """What ``ranked`` rows of one transaction are compared by: the smallest is the one that resolving all their log rows together picks."""
    rest = [c for c in IMPRESSION_COLUMNS if c not in ("transaction_id", "delivered_at")]
    rank = ["_tier", "_miss", "household_id", "campaign_id", "event_date", "ip_address", "device_id"]
    others = [c for c in columns if c not in ("transaction_id", "delivered_at", *rest, *rank)]
    return F.struct(*rank, F.upper("visitor_state_province").alias("_st"), "delivered_at",
                    *[c for c in rest if c not in rank], *others)


def best_rows(rows: DataFrame) -> DataFrame:
    """The best of each transaction's ``ranked`` rows, by :func:`row_order`."""
    picked = rows.groupBy("transaction_id").agg(F.min(row_order(rows.columns)).alias("_p"))
    return picked.select(*[F.col("transaction_id") if c == "transaction_id" else F.col(f"_p.{c}").alias(c) for c in rows.columns])


def conversion_resolution(conversions: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row per (household, campaign): best match priority, then partner id (NULL first).

    Feed rows are reduced per (identity, campaign) before the fan-out join to
    the bridge, so a shared identity multiplies distinct campaigns, not rows.
    """
    conv = conversions.select("maid", "ip", "campaign_id", "partner_campaign_id").distinct()
    dev_edges = (bridge.where(F.col("identity").isNotNull() & (F.col("id_type") != "ip"))
                 .select(F.col("identity").alias("maid"), "household_id").distinct())
    ip_edges = (bridge.where(F.col("identity").isNotNull() & (F.col("id_type") == "ip"))
                .select(F.col("identity").alias("ip"), "household_id"))
    partner_key = F.struct(F.col("partner_campaign_id").isNotNull().alias("k"),
                           F.col("partner_campaign_id").alias("p"))

    by_maid = conv.groupBy("maid", "campaign_id").agg(F.min(partner_key).alias("pk"))
    p1 = by_maid.join(dev_edges, "maid").select(
        "household_id", "campaign_id", F.lit(1).alias("prio"), "pk")

    fallback = conv.join(dev_edges.select("maid").distinct(), "maid", "left_anti")
    by_ip = fallback.groupBy("ip", "campaign_id").agg(F.min(partner_key).alias("pk"))
    p2 = by_ip.join(ip_edges, "ip").select(
        "household_id", "campaign_id", F.lit(2).alias("prio"), "pk")

    best = p1.unionByName(p2).groupBy("household_id", "campaign_id").agg(
        F.min(F.struct("prio", "pk")).alias("b"))
    return best.select(
        "household_id", "campaign_id",
        F.col("b.pk.p").alias("partner_campaign_id"),
        F.col("b.prio").cast("int").alias("match_priority"),
    )


def conversion_times(conversions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Earliest conversion time per (household, campaign) at its winning priority.

    Same tiers as :func:`conversion_resolution`: device candidates, and IP
    candidates only for rows whose device matches nothing. Feed rows are
    reduced per (identity, campaign) before the fan-out join.
    """
    conv = conversions.where(F.col("campaign_id").isNotNull()).select(
        "maid", "ip", "campaign_id", "converted_at")
    dev_edges = (bridge.where(F.col("identity").isNotNull() & (F.col("id_type") != "ip"))
                 .select(F.col("identity").alias("maid"), "household_id").distinct())
    ip_edges = (bridge.where(F.col("identity").isNotNull() & (F.col("id_type") == "ip"))
                .select(F.col("identity").alias("ip"), "household_id"))
    p1 = (conv.groupBy("maid", "campaign_id").agg(F.min("converted_at").alias("t"))
          .join(dev_edges, "maid").select("household_id", "campaign_id", F.lit(1).alias("prio"), "t"))
    p2 = (conv.join(dev_edges.select("maid").distinct(), "maid", "left_anti")
          .groupBy("ip", "campaign_id").agg(F.min("converted_at").alias("t"))
          .join(ip_edges, "ip").select("household_id", "campaign_id", F.lit(2).alias("prio"), "t"))
    best = p1.unionByName(p2).groupBy("household_id", "campaign_id").agg(
        F.min(F.struct("prio", F.col("t").isNull().alias("unknown"), "t")).alias("b"))
    return best.select("household_id", "campaign_id", F.col("b.t").alias("converted_at"))


LAG_BUCKETS = [(None, -1, "before first exposure"), (0, 0, "same day"), (1, 1, "1 day"),
               (2, 7, "2-7 days"), (8, 30, "8-30 days"), (31, None, "over 30 days")]


def conversion_lag_report(exposure: DataFrame, conversions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Households per campaign and lag bucket from first exposure to conversion.

    The lag is whole days from the household's first exposure start to its
    earliest conversion on the campaign; a negative lag means the conversion
    came first, which the flag without a time window still attributes.
    """
    first = (exposure.where(F.col("campaign_id").isNotNull())
             .groupBy("household_id", "campaign_id")
             .agg(F.min("event_start_time").alias("first_exposure")))
    lag = F.floor((F.unix_micros("converted_at") - F.unix_micros("first_exposure")) / F.lit(86_400_000_000))
    bucket = None
    for lo, hi, label in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("lag_days") >= lo)
        if hi is not None:
            cond = cond & (F.col("lag_days") <= hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return (
        first.join(conversion_times(conversions, bridge), ["household_id", "campaign_id"])
        .withColumn("lag_days", lag)
        .groupBy("campaign_id", bucket.alias("lag_bucket"))
        .agg(F.count(F.lit(1)).alias("households"),
             F.min("lag_days").alias("min_lag_days"), F.max("lag_days").alias("max_lag_days"))
    )


def conversion_match_breakdown(conversions: DataFrame, bridge: DataFrame, spark) -> DataFrame:
    """Feed rows per outcome (device, ip, unmatched) and resolved pairs per tier."""
    dev_ids = (bridge.where(F.col("identity").isNotNull() & (F.col("id_type") != "ip"))
               .select(F.col("identity").alias("maid")).distinct().withColumn("_dev", F.lit(True)))
    ip_ids = (bridge.where(F.col("identity").isNotNull() & (F.col("id_type") == "ip"))
              .select(F.col("identity").alias("ip")).distinct().withColumn("_ip", F.lit(True)))
    rows = conversions.join(dev_ids, "maid", "left").join(ip_ids, "ip", "left")
    outcome = (F.when(F.col("_dev"), F.lit("device"))
               .when(F.col("_ip"), F.lit("ip")).otherwise(F.lit("unmatched")))
    feed = rows.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("feed_rows"))
    pairs = conversion_resolution(conversions, bridge).groupBy(
        F.when(F.col("match_priority") == 1, F.lit("device")).otherwise(F.lit("ip")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("household_campaigns"))
    outcomes = spark.createDataFrame([("device",), ("ip",), ("unmatched",)], "outcome string")
    return outcomes.join(feed, "outcome", "left").join(pairs, "outcome", "left").select(
        "outcome",
        F.coalesce("feed_rows", F.lit(0)).cast("bigint").alias("feed_rows"),
        F.coalesce("household_campaigns", F.lit(0)).cast("bigint").alias("household_campaigns"),
    )


EXPOSURE_COLUMNS = ["household_id", "partner_campaign_id", "has_conversion", *IMPRESSION_COLUMNS]


def flag_conversions(resolved: DataFrame, conversions_resolved: DataFrame,
                     columns: Sequence[str] = ()) -> DataFrame:
    """Attach the conversion flag and partner id on (household, campaign).

    No time window: every impression of a converting household and campaign
    is flagged. ``columns`` are those to return, by default all.
    """
    conv = conversions_resolved.select(
        "household_id", "campaign_id", "partner_campaign_id", F.lit(True).alias("_conv"))
    return (
        resolved.join(conv, ["household_id", "campaign_id"], "left")
        .withColumn("has_conversion", F.coalesce(F.col("_conv"), F.lit(False)))
        .select(*(columns or EXPOSURE_COLUMNS))
    )


REACH_COLUMNS = ["household_id", "transaction_id", "campaign_id", "event_date", "has_conversion", "partner_campaign_id"]


def campaign_reach(impressions: DataFrame, bridge: DataFrame, spine: DataFrame, conversions_resolved: DataFrame) -> DataFrame:
    """The exposure table's rows with only the columns that campaign reports need.

    They all come from the winning probe, so the log's wide columns are never read.
    """
    resolved = resolve_transactions(impressions, bridge, spine).where(F.col("win").isNotNull()).select(
        "transaction_id", F.col("win.hh").alias("household_id"), "win.campaign_id", "win.event_date")
    return flag_conversions(resolved, conversions_resolved, REACH_COLUMNS)


def campaign_exposure(impressions: DataFrame, conversions: DataFrame, bridge: DataFrame,
                      spine: DataFrame, conversions_resolved: DataFrame | None = None,
                      lookups: tuple[DataFrame, DataFrame] | None = None,
                      columns: Sequence[str] = EXPOSURE_COLUMNS) -> DataFrame:
    """The exposure table: resolved impressions flagged with conversions.

    A report that needs only some ``columns`` reads only those of the log.
    """
    if conversions_resolved is None:
        conversions_resolved = conversion_resolution(conversions, bridge)
    log_columns = {"campaign_id", *columns} & set(IMPRESSION_COLUMNS)
    return resolved_impression_rows(impressions, bridge, spine, lookups, log_columns, conversions_resolved).select(*columns)


def legacy_coalesce_resolution(impressions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Older rule: IP households else device households, rows repeated, no ranking.

    An IP-matched row repeats each IP household once per edge matching its
    device (at least once); a row without an IP household gets each
    device-matched household once per matching edge.
    """
    ip_edges = bridge.where(F.col("id_type") == "ip").select(
        F.col("identity").alias("ip_address"), F.col("household_id").alias("_hh"))
    device_edges = bridge.where(F.col("identity").isNotNull()).select(
        F.col("identity").alias("device_id"), F.col("household_id").alias("_hh"))
    edge_counts = device_edges.groupBy("device_id").agg(F.count(F.lit(1)).alias("_m"))
    rows = impressions.select("transaction_id", "ip_address", "device_id")

    via_ip = (
        rows.join(ip_edges, "ip_address")
        .join(edge_counts, "device_id", "left")
        .select("transaction_id", "_hh",
                F.greatest(F.coalesce("_m", F.lit(0)), F.lit(1)).cast("int").alias("_n"))
        .select("transaction_id",
                F.explode(F.array_repeat(F.col("_hh"), F.col("_n"))).alias("household_id"))
    )
    via_device = (
        rows.join(ip_edges.select("ip_address").distinct(), "ip_address", "left_anti")
        .join(device_edges, "device_id")
        .select("transaction_id", F.col("_hh").alias("household_id"))
    )
    return via_ip.unionByName(via_device)


def legacy_any_id_resolution(conversions: DataFrame, bridge: DataFrame) -> DataFrame:
    """Older rule: any edge matching the device id or the IP, then distinct."""
    ids = (
        conversions.select(
            F.explode(F.array("maid", "ip")).alias("identity"), "campaign_id", "partner_campaign_id")
        .where(F.col("identity").isNotNull())
        .distinct()
    )
    edges = bridge.where(F.col("identity").isNotNull()).select("identity", "household_id")
    return ids.join(edges, "identity").select(
        "household_id", "campaign_id", "partner_campaign_id").distinct()
