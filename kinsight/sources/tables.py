"""Source tables: declared schemas and readers.

Every feed is read with an explicit schema so that a new or reordered column in
a delivery never changes the shape of the jobs built on it, and so that only
the declared columns reach the Parquet reader (column pruning starts here).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ID_LINKS = _struct(("hh_id", S), ("person_id", S), ("identity", S), ("id_type", S))

# Column order of the wide coded profile as delivered. All values are text.
PROFILE_COLUMNS = (
    ["person_id", "state_code", "persona_code", "p2_gender"]
    + [
        "age_95_99", "age_90_94", "age_85_89", "age_80_84", "age_75_79", "age_70_74",
        "age_65_69", "age_55_59", "age_50_54", "age_45_49", "age_40_44", "age_35_39",
        "age_30_34", "age_25_29", "age_21_24", "age_19_24", "age_18_20", "age_55_64",
        "age_45_54", "age_35_44", "age_25_34", "age_18_24", "age_65_plus", "age_75_plus",
        "age_35_54", "age_25_49", "age_18_49", "age_18_39", "age_18_34",
    ]
    + ["sex_male", "sex_female"]
    + ["edu_graduate", "edu_bachelor", "edu_some_college", "edu_high_school", "edu_less_hs"]
    + ["is_married", "is_single"]
    + ["veh_suv", "veh_pickup", "veh_sedan", "veh_hybrid", "veh_electric", "veh_luxury"]
    + ["cat_apparel", "cat_electronics", "cat_grocery", "cat_pet", "cat_toys", "cat_supplements"]
    + ["chn_online", "chn_instore", "pay_cash", "pay_credit", "pay_mobile"]
    + ["freq_instore_high", "freq_online_high"]
    + ["med_streaming_y", "med_news_y", "med_podcast_y", "cord_cutter"]
    + ["kid_0_3", "kid_4_6", "kid_tween", "kid_teen", "kid_one", "kid_two_plus"]
    + [
        "int_crafts", "int_audiobooks", "int_reading", "int_gardening", "int_cooking",
        "int_fitness", "int_photography", "int_boating",
    ]
    + ["spt_golf", "spt_running", "spt_fishing", "spt_skiing"]
    + ["trv_cruise", "trv_international", "trv_domestic", "trv_rv"]
    + ["card_premium", "card_store", "card_travel"]
    + ["inv_stocks", "inv_real_estate", "inv_retirement", "buy_coupon"]
    + ["med_streaming_a", "med_sports_net_a", "med_gamer_a"]
    + ["ethnic_1", "ethnic_2", "occupation_1", "occupation_2", "job_title", "owner_renter"]
    + ["income_code", "net_worth_code", "home_value_range", "fin_health"]
    + ["spend_clothing", "spend_dining", "spend_travel", "spend_electronics", "spend_donations"]
    + ["est_grocery_usd", "est_apparel_usd", "est_travel_usd"]
)
CONSUMER_PROFILES = _struct(*[(c, S) for c in PROFILE_COLUMNS])

AD_IMPRESSIONS = _struct(
    ("transaction_id", S),
    ("ad_unit_id", S),
    ("event_start_time", TS),
    ("event_end_time", TS),
    ("ip_address", S),
    ("device_id", S),
    ("platform_group", S),
    ("campaign_id", S),
    ("placement_id", S),
    ("creative_id", S),
    ("creative_duration", T.IntegerType()),
    ("revenue", T.DecimalType(12, 2)),
    ("net_value", T.DoubleType()),
    ("visitor_city", S),
    ("visitor_state_province", S),
    ("visitor_postal_code", S),
    ("visitor_country", S),
    ("site_id", S),
    ("raw_user_agent", S),
    ("matched_targeting_items", T.ArrayType(S)),
    ("delivered_at", TS),
    ("event_date", T.DateType()),
)
IMPRESSION_COLUMNS = [f.name for f in AD_IMPRESSIONS.fields]

EXPOSURE = T.StructType(
    [T.StructField("household_id", S), T.StructField("partner_campaign_id", S),
     T.StructField("has_conversion", T.BooleanType())] + list(AD_IMPRESSIONS.fields))

CONVERSION_EVENTS = _struct(
    ("maid", S), ("ip", S), ("campaign_id", S), ("partner_campaign_id", S), ("converted_at", TS)
)
SEGMENT_TAXONOMY = _struct(
    ("segment", T.LongType()), ("segment_name", S), ("segment_description", S)
)
SEGMENT_MEMBERS = _struct(
    ("identity", S), ("id_type", S), ("segment", T.LongType()), ("active_status", S)
)
TV_SEGMENTS = _struct(("ip_address", S), ("segment_id", S), ("segment_name", S))
DEVICE_AUDIENCE_FEED = _struct(("device_id", S), ("audience_name", S))
PERSONA_CODES = _struct(("persona_code", S), ("persona_name", S))

SCHEMAS: dict[str, T.StructType] = {
    "id_links": ID_LINKS,
    "consumer_profiles": CONSUMER_PROFILES,
    "ad_impressions": AD_IMPRESSIONS,
    "conversion_events": CONVERSION_EVENTS,
    "segment_taxonomy": SEGMENT_TAXONOMY,
    "segment_members": SEGMENT_MEMBERS,
    "tv_segments": TV_SEGMENTS,
    "device_audience_feed": DEVICE_AUDIENCE_FEED,
    "persona_codes": PERSONA_CODES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a source table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV lookup (a seed) with a declared schema; nothing is inferred."""
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=True)


class Sources:
    """Lazy accessor for the source tables of one data folder.

    ``Sources(spark, path).ad_impressions`` is a plain DataFrame over the
    Parquet files; nothing is read until an action runs. ``replaced`` gives
    tables that come from elsewhere, such as a lookup loaded from a CSV file.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **replaced: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self.replaced = replaced

    def table(self, name: str) -> DataFrame:
        if name in self.replaced:
            return self.replaced[name]
        return read_source(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
