"""Named queries: each takes ``(spark, data_dir)``, reads the source tables of
that folder and returns a DataFrame.

These bind the operators to the source tables with the parameters of a
standard run (category, level, search text). Jobs that write tables
(monthly refresh, nightly loads, streams) live in :mod:`kinsight.plans` and
:mod:`kinsight.streaming`; their query functions write under a fresh folder
inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinsight.operators import attribution as att
from kinsight.operators import audiences as aud
from kinsight.operators import graph
from kinsight.operators import identity as idn
from kinsight.operators import models
from kinsight.operators import outcomes
from kinsight.operators import profiles as prof
from kinsight.operators import quality as qc
from kinsight.operators import reach_sketches
from kinsight.operators import segments as seg
from kinsight.operators import taxonomy as tax
from kinsight.plans import audience_index
from kinsight.plans import conversion_backfill as backfill
from kinsight.plans import discovery
from kinsight.plans import full_build as full_job
from kinsight.plans import publishing
from kinsight.plans import quality_report as qr_job
from kinsight.plans import segment_refresh as seg_job
from kinsight.plans import stored_tables as stored
from kinsight.session import input_state, new_work_dir, together
from kinsight.sources.tables import Sources, table_path
from kinsight.streaming import exposure_stream
from kinsight.streaming import impression_dedup as stream_dedup

# Parameters of the standard run.
LEAF_CATEGORY = "Retail Shopping"
LEVEL_A = {"l1": "Automotive"}
LEVEL_B = {"l1": "Travel"}
SEARCH_TEXT = "sport"
MISSPELT_TEXT = "automotve"


def run_date() -> dt.date:
    """The snapshot date of a run: today's UTC date."""
    return dt.datetime.now(dt.timezone.utc).date()


class Model:
    """The derived tables of one data folder, built lazily and shared within a query."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date | None = None):
        self.spark = spark
        self.src = Sources(spark, data_dir)
        self.as_of = as_of or run_date()
        self._memo: dict[str, DataFrame] = {}

    def _get(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @property
    def bridge(self) -> DataFrame:
        """The stored identity bridge, built once per data folder and session."""
        return self._get("bridge", lambda: _job_run(
            self.spark, self.src.data_dir, "identity-bridge",
            lambda work: stored.build_identity_bridge(self.spark, self.src, work)))

    @property
    def rep_profiles(self) -> DataFrame:
        return self._get("rep", lambda: prof.representative_profiles(
            self.src.id_links, self.src.consumer_profiles))

    @property
    def spine(self) -> DataFrame:
        return self._get("spine", lambda: prof.decode_spine(self.rep_profiles, self.as_of))

    @property
    def spine_state(self) -> DataFrame:
        """Stored (household_id, state) of the spine, built once per data folder and session."""
        return self._get("spine_state", lambda: _job_run(
            self.spark, self.src.data_dir, "spine-state",
            lambda work: stored.build_spine_state(self.spark, self.src, work)))

    @property
    def conversions_resolved(self) -> DataFrame:
        return self._get("conv", lambda: att.conversion_resolution(
            self.src.conversion_events, self.bridge))

    @property
    def reach(self) -> DataFrame:
        return self._get("reach", lambda: att.campaign_reach(
            self.src.ad_impressions, self.bridge, self.spine_state, self.conversions_resolved))

    @property
    def exposure(self) -> DataFrame:
        return self._get("exposure", lambda: att.campaign_exposure(
            self.src.ad_impressions, self.src.conversion_events, self.bridge, self.spine_state,
            self.conversions_resolved))

    def exposure_columns(self, *columns: str) -> DataFrame:
        """Some columns of the exposure table, computed from a log scan as narrow as they allow."""
        return att.campaign_exposure(self.src.ad_impressions, self.src.conversion_events, self.bridge,
                                     self.spine_state, self.conversions_resolved, columns=columns)

    @property
    def impressions_resolved(self) -> DataFrame:
        return self._get("resolved", lambda: att.impression_resolution(
            self.src.ad_impressions, self.bridge, self.spine_state))

    @property
    def metadata(self) -> DataFrame:
        return self._get("metadata", lambda: tax.taxonomy_metadata(self.src.segment_taxonomy))

    @property
    def snapshot(self) -> DataFrame:
        return self._get("snapshot", lambda: seg.device_audience_snapshot(
            self.src.device_audience_feed))

    @property
    def taxonomy_members(self) -> DataFrame:
        return self._get("taxm", lambda: seg.taxonomy_memberships(
            self.src.segment_members, self.metadata, self.bridge))

    @property
    def fact(self) -> DataFrame:
        return self._get("fact", lambda: seg.household_segments(
            self.taxonomy_members,
            seg.ip_memberships(self.src.tv_segments, self.bridge),
            seg.device_memberships(self.snapshot, self.bridge),
            seg.persona_memberships(self.rep_profiles, self.src.persona_codes)))

    @property
    def taxonomy_fact(self) -> DataFrame:
        """The fact's taxonomy part; the filter prunes the other feeds from the plan."""
        return self.fact.where(F.col("segment_source") == "taxonomy")

    @property
    def dictionary(self) -> DataFrame:
        return self._get("dictionary", lambda: seg.segment_dictionary(
            self.metadata, self.src.tv_segments, self.snapshot, self.src.persona_codes))

    @property
    def closure(self) -> DataFrame:
        return self._get("closure", lambda: tax.ancestor_closure(tax.metadata_nodes(self.metadata)))


# --- identity -----------------------------------------------------------

def household_representative(spark: SparkSession, data_dir: str) -> DataFrame:
    return idn.representative_member(Sources(spark, data_dir).id_links)


def identity_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).bridge


def shared_identity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return idn.shared_identities(Model(spark, data_dir).bridge)


def household_identity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return idn.household_identity_counts(m.src.id_links, m.bridge)


def identity_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return idn.identity_match_rate(m.bridge, m.src.device_audience_feed, m.src.tv_segments,
                                   m.src.segment_members, m.src.conversion_events)


def id_links_grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return idn.grain_violations(Sources(spark, data_dir).id_links)


# --- spine and marts ----------------------------------------------------

def _spine_part(columns: list[str]):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        m = Model(spark, data_dir)
        return prof.decode_spine(m.rep_profiles, m.as_of, ["household_id", *columns])
    return query


spine_gender = _spine_part(["gender"])
spine_age = _spine_part(["age", "age_bucket"])
spine_ethnicity = _spine_part(["ethnicity_code"])
spine_occupation = _spine_part(["occupation_code", "job_title_code"])
spine_education_marital = _spine_part(["education", "marital_status"])
spine_income = _spine_part(["income_range", "income", "income_bucket"])
spine_net_worth = _spine_part(["net_worth_range", "net_worth", "net_worth_bucket"])
spine_children = _spine_part(["child_age_group", "number_of_children", "presence_of_children"])
spine_interest_lists = _spine_part(
    ["interests_general", "interests_reading", "interests_sports", "interests_travel"])
spine_vehicle_lists = _spine_part(["vehicle_styles", "vehicle_fuels"])
spine_finance_lists = _spine_part(["credit_cards", "investments"])
spine_home_attributes = _spine_part(
    ["state", "home_ownership_code", "home_ownership", "home_value_range", "financial_health",
     "postcode", "county", "household_size", "snapshot_date"])


def household_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).spine


def individual_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return prof.individual_mart(m.spine, m.as_of)


def household_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return prof.household_mart(m.spine, m.as_of)


def purchase_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return prof.purchase_mart(m.rep_profiles, m.as_of)


def media_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return prof.media_mart(m.rep_profiles, m.as_of)


def spine_value_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    from kinsight.operators.values import value_dictionary
    m = Model(spark, data_dir)
    return value_dictionary(
        m.spine, ["gender", "age_bucket", "education", "marital_status", "state", "income_bucket"],
        ["interests_general", "vehicle_styles", "credit_cards"])


# --- attribution --------------------------------------------------------

def impression_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).impressions_resolved


def campaign_state_match(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return att.campaign_state_match(m.src.ad_impressions, m.bridge, m.spine_state)


def conversion_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return att.conversion_lag_report(m.exposure_columns("household_id", "campaign_id", "event_start_time"), m.src.conversion_events, m.bridge)


def conversion_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).conversions_resolved


def campaign_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).exposure


def legacy_coalesce_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return att.legacy_coalesce_resolution(m.src.ad_impressions, m.bridge)


def legacy_any_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return att.legacy_any_id_resolution(m.src.conversion_events, m.bridge)


def impression_match_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return att.impression_match_breakdown(m.src.ad_impressions, m.bridge, m.spine_state, spark)


def conversion_match_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return att.conversion_match_breakdown(m.src.conversion_events, m.bridge, spark)


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.campaign_summary(Model(spark, data_dir).exposure_columns(
        "household_id", "campaign_id", "has_conversion", "revenue"))


def campaign_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often households that saw a campaign converted than those that did not."""
    m = Model(spark, data_dir)
    return outcomes.campaign_conversion_lift(
        outcomes.reached_households(m.src.ad_impressions, m.impressions_resolved), m.conversions_resolved,
        idn.spine_households(m.src.id_links))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which placement and creative a household saw last before it converted."""
    m = Model(spark, data_dir)
    return outcomes.last_touch_attribution(m.src.ad_impressions, m.impressions_resolved,
                                           att.conversion_times(m.src.conversion_events, m.bridge))


def retargeting_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identities of households that saw a campaign but have not converted, for the ad server."""
    m = Model(spark, data_dir)
    return outcomes.retargeting_export(outcomes.reached_households(m.src.ad_impressions, m.impressions_resolved),
                                       m.conversions_resolved, m.bridge)


def campaign_demographic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes of the households each campaign reached and converted, against all households."""
    m = Model(spark, data_dir)
    return outcomes.campaign_demographic_index(outcomes.reached_households(m.src.ad_impressions, m.impressions_resolved),
                                               m.conversions_resolved, prof.individual_mart(m.spine, m.as_of))


def creative_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats of each creative within the viewing sessions of households, to set frequency caps."""
    m = Model(spark, data_dir)
    return outcomes.creative_repetition(m.src.ad_impressions, m.impressions_resolved)


def campaign_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.campaign_daily_reach(Model(spark, data_dir).reach)


def campaign_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.campaign_reach_estimate(Model(spark, data_dir).reach)


def campaign_shared_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households that two campaigns share, and those that only the first reached."""
    return reach_sketches.shared_reach(reach_sketches.campaign_sketches(
        reach_sketches.daily_sketches(Model(spark, data_dir).reach)))


def campaign_incremental_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households that each campaign adds to those of all larger campaigns."""
    return reach_sketches.incremental_reach(reach_sketches.campaign_sketches(
        reach_sketches.daily_sketches(Model(spark, data_dir).reach)))


def campaign_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.campaign_frequency_distribution(Model(spark, data_dir).reach)


def persona_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    groups = seg.persona_memberships(m.rep_profiles, m.src.persona_codes).select(
        "household_id", F.col("segment_id").alias("persona_code"))
    return aud.reach_by_group(m.reach, groups, "persona_code")


def category_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    groups = aud.category_members(m.taxonomy_fact, m.dictionary)
    return aud.reach_by_group(m.reach, groups, "category")


# --- taxonomy and segments ----------------------------------------------

def taxonomy_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).metadata


def taxonomy_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.taxonomy_categories(Model(spark, data_dir).metadata)


def taxonomy_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).closure


def taxonomy_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memberships merged into one stored target for each identity type."""
    m = Model(spark, data_dir)
    run = seg_job.SegmentRun(new_work_dir(spark, "taxonomy-memberships"))
    return seg_job.refresh_taxonomy_targets(spark, m.src, run, m.bridge, m.metadata)


def ip_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return seg.ip_memberships(m.src.tv_segments, m.bridge)


def device_audience_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.build_device_snapshot(spark, Sources(spark, data_dir),
                                        new_work_dir(spark, "device-snapshot"))


def device_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return seg.device_memberships(m.snapshot, m.bridge)


def persona_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return seg.persona_memberships(m.rep_profiles, m.src.persona_codes)


def household_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact as the nightly segment build writes it (clustered, checked)."""
    return seg_job.fact_rows(spark, _segment_run(spark, data_dir))


def segment_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(spark, data_dir).dictionary


def normalize_segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    return seg.normalized_names(s.tv_segments, s.device_audience_feed)


def category_leaf_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return seg.category_leaf_memberships(m.src.segment_members, m.metadata, m.bridge, LEAF_CATEGORY)


def prefilter_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return seg.prefilter_memberships(m.src.segment_members, m.bridge)


def described_household_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every membership with its segment's name, levels and description."""
    m = Model(spark, data_dir)
    return seg.describe_segments(m.fact, m.dictionary).select(
        "household_id", "segment_id", "segment_source", "segment_name", *[f"segment_l{i}" for i in range(1, 6)], "segment_description")


def segment_overlap_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do a topic's taxonomy category and its TV and device audiences hold the same households?"""
    m = Model(spark, data_dir)
    return aud.segment_overlap_by_source(m.fact, m.dictionary)


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.segment_sizes(Model(spark, data_dir).fact)


def segment_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.segment_size_estimate(Model(spark, data_dir).fact)


def rolled_up_segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return aud.rolled_up_segment_sizes(m.taxonomy_fact, tax.metadata_nodes(m.metadata), m.closure)


def category_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return aud.category_overlap_matrix(aud.category_members(m.taxonomy_fact, m.dictionary))


# --- audiences ----------------------------------------------------------

def audience_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return aud.audience_by_level(m.taxonomy_fact, m.dictionary, LEVEL_A)


def audience_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return aud.audience_by_search(m.fact, m.dictionary, SEARCH_TEXT)


def audience_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return aud.audience_intersect(aud.audience_by_level(m.taxonomy_fact, m.dictionary, LEVEL_A),
                                  aud.audience_by_level(m.taxonomy_fact, m.dictionary, LEVEL_B))


def audience_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return aud.audience_exclude(aud.audience_by_level(m.taxonomy_fact, m.dictionary, LEVEL_A),
                                aud.audience_by_level(m.taxonomy_fact, m.dictionary, LEVEL_B))


def audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    audience = aud.audience_by_level(m.taxonomy_fact, m.dictionary, LEVEL_A)
    return aud.audience_profile(audience, prof.individual_mart(m.spine, m.as_of))


# --- quality ------------------------------------------------------------

def segment_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks the nightly segment build ran on its stored fact and dictionary."""
    run = _segment_run(spark, data_dir)
    return spark.read.parquet(run.path("checks")).select(*qc.REPORT_COLUMNS)


def device_snapshot_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks the nightly segment build ran on its stored device snapshot."""
    run = _segment_run(spark, data_dir)
    return spark.read.parquet(run.path("device_snapshot_checks")).select(*qc.REPORT_COLUMNS)


# --- jobs ---------------------------------------------------------------

# Completed job runs of this process, keyed by application, data folder, job and
# the state of the input files: later queries read the tables the run wrote
# until any input file changes.
_RUNS: dict[tuple, object] = {}


def _job_run(spark: SparkSession, data_dir: str, job: str, build):
    key = (spark.sparkContext.applicationId, data_dir, job, input_state(spark, data_dir))
    if key not in _RUNS:
        _RUNS[key] = build(new_work_dir(spark, job))
    return _RUNS[key]


LOOKBACK_DAYS = 7


# Conversions from this time on arrive after the exposures were first flagged.
LATE_CONVERSIONS_FROM = dt.datetime(2026, 6, 16, tzinfo=dt.timezone.utc)


def conversion_flag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored exposures flagged again once later conversions are in."""
    m, work = Model(spark, data_dir), new_work_dir(spark, "conversion-backfill")
    target = f"{work}/exposure"
    early = m.src.conversion_events.where(F.col("converted_at") < F.lit(LATE_CONVERSIONS_FROM))
    backfill.load_flagged(m.src.ad_impressions, m.impressions_resolved, att.conversion_resolution(early, m.bridge), target)
    return backfill.backfill_flags(spark, target, m.conversions_resolved, work).select(
        "transaction_id", "household_id", "campaign_id", "has_conversion", "partner_campaign_id", "changed")


def _impression_files(data_dir: str) -> str:
    """A pattern for the log's files: a stream can read one lone file only by a pattern."""
    return table_path(data_dir, "ad_impression[s]")


def impression_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivered copy of each transaction, read as a stream of files."""
    work = new_work_dir(spark, "impression-stream")
    return stream_dedup.impression_stream_dedup(
        spark, _impression_files(data_dir), f"{work}/first-copies", f"{work}/checkpoint")


def exposure_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exposure table, fed by a stream of impression files."""
    return exposure_stream.exposure_stream_load(
        spark, Sources(spark, data_dir), _impression_files(data_dir), new_work_dir(spark, "exposure-stream"))


UPSERT_TARGET_UNTIL = dt.date(2026, 6, 15)
UPSERT_DELTA_FROM = dt.date(2026, 6, 14)


def _segment_run(spark: SparkSession, data_dir: str):
    return _job_run(spark, data_dir, "nightly-segments", lambda work: seg_job.segment_refresh(
        spark, Sources(spark, data_dir), work, bridge=Model(spark, data_dir).bridge))


def nightly_segment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg_job.fact_rows(spark, _segment_run(spark, data_dir))


def weekly_segment_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    run = seg_job.segment_refresh(spark, Sources(spark, data_dir),
                                  new_work_dir(spark, "weekly-segments"), full_refresh=True,
                                  bridge=Model(spark, data_dir).bridge)
    return seg_job.fact_rows(spark, run)


def _audience_index(spark: SparkSession, data_dir: str) -> audience_index.AudienceIndex:
    run = _segment_run(spark, data_dir)
    return _job_run(spark, data_dir, "audience-index", lambda work: audience_index.build_audience_index(
        spark, seg_job.fact_rows(spark, run), seg_job.dictionary_rows(spark, run), work))


def audience_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households in a level audience and a search audience but not in a second level audience, from stored bitmaps."""
    index = _audience_index(spark, data_dir)
    dictionary = seg_job.dictionary_rows(spark, _segment_run(spark, data_dir))

    def level(levels):
        return aud.level_segments(dictionary, levels).withColumn("segment_source", F.lit("taxonomy"))

    return index.households([level(LEVEL_A), index.search(SEARCH_TEXT).where("contains")], [level(LEVEL_B)])


def segment_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments for a misspelt text, best first."""
    return _audience_index(spark, data_dir).search(MISSPELT_TEXT)


def audience_discovery_session(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _segment_run(spark, data_dir)
    session = discovery.discovery_session(
        seg_job.fact_rows(spark, run), seg_job.dictionary_rows(spark, run), SEARCH_TEXT, LEVEL_A,
        new_work_dir(spark, "discovery"))
    return session.audience


def full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and failed checks of every table of a first deployment."""
    return full_job.full_build(spark, Sources(spark, data_dir), new_work_dir(spark, "full-build"), run_date())


# Names under which analysts know the key columns.
PUBLISHED_NAMES = {"household_id": "unit_id", "hh_id": "unit_hh_id"}


def published_table_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the published tables with its type, meaning and number of filled rows."""
    work = new_work_dir(spark, "published")
    built = full_job.build_tables(spark, Sources(spark, data_dir), f"{work}/build", run_date())
    return publishing.publish_tables(spark, {name: built.table(spark, name) for name in built.paths()}, f"{work}/tables", PUBLISHED_NAMES)


# --- graph and models ---------------------------------------------------

def household_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return graph.identity_components(m.src.id_links, m.bridge)


def lookalike_audience_model(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    seed = aud.audience_by_level(m.taxonomy_fact, m.dictionary, LEVEL_A)
    return models.lookalike_audience(m.spine, seed)


def conversion_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Model(spark, data_dir)
    return models.conversion_propensity(m.reach, m.spine)
