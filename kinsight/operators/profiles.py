"""Household spine and analytics marts.

The spine takes each household's representative person (smallest person id),
left-joins that person's coded profile and decodes it in a single
projection. Households whose representative has no profile keep their row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinsight.functions import codebook as cb
from kinsight.functions.decode import (
    any_flag,
    decode_code,
    exclusive_flag,
    fill_unknown,
    first_flag,
    first_present,
    flags_to_list,
    keep_known,
    pairs_to_list,
    typed_null,
)
from kinsight.operators.identity import representative_member


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The snapshot date: a given date, or the run's current date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def representative_profiles(id_links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Representative person of each household left-joined to its profile rows.

    Exact repeated profile rows repeat the household, as the spine specifies.
    Only profile columns used downstream are read (Catalyst prunes the rest).
    """
    return representative_member(id_links).join(profiles, "person_id", "left")


def _spine_columns(as_of: Column) -> dict[str, Column]:
    age = first_flag([(f"age_{s}", a) for s, a, _ in cb.AGE_RULES], cb.YES_Y)
    age_bucket = first_flag([(f"age_{s}", b) for s, _, b in cb.AGE_RULES], cb.YES_Y)
    gender = exclusive_flag(
        ("sex_male", "M"), ("sex_female", "F"),
        F.when(F.col("p2_gender").isin("M", "F"), F.col("p2_gender")),
    )
    return {
        "household_id": F.col("household_id"),
        "hh_id": F.col("household_id"),
        "person_id": F.col("person_id"),
        "snapshot_date": as_of,
        "gender": gender,
        "age": age.cast("int"),
        "age_bucket": age_bucket.cast("int"),
        "ethnicity_code": keep_known(first_present(["ethnic_1", "ethnic_2"]), cb.ETHNICITY_CODES),
        "education": first_flag(cb.EDUCATION_RULES, cb.YES_Y),
        "marital_status": first_flag(cb.MARITAL_RULES, cb.YES_Y),
        "state": F.col("state_code"),
        "postcode": typed_null("string"),
        "county": typed_null("string"),
        "occupation_code": keep_known(
            first_present(["occupation_1", "occupation_2"]), cb.OCCUPATION_CODES),
        "job_title_code": keep_known("job_title", cb.JOB_TITLE_CODES),
        "home_ownership_code": F.col("owner_renter"),
        "home_ownership": decode_code("owner_renter", cb.OWNERSHIP),
        "income_range": F.col("income_code"),
        "income": decode_code("income_code", cb.INCOME_MIDPOINT).cast("int"),
        "income_bucket": decode_code("income_code", cb.INCOME_BUCKET).cast("int"),
        "net_worth_range": F.col("net_worth_code"),
        "net_worth": decode_code("net_worth_code", cb.NET_WORTH_MIDPOINT).cast("int"),
        "net_worth_bucket": decode_code("net_worth_code", cb.NET_WORTH_BAND),
        "home_value_range": F.col("home_value_range"),
        "household_size": typed_null("string"),
        "child_age_group": flags_to_list([(c, lab, cb.YES_A) for c, lab in cb.CHILD_AGE_GROUPS]),
        "number_of_children": first_flag(cb.CHILD_COUNT_RULES, cb.YES_A),
        "presence_of_children": any_flag(cb.CHILD_FLAGS, cb.YES_A),
        "interests_general": flags_to_list(cb.INTERESTS_GENERAL),
        "interests_reading": flags_to_list(cb.INTERESTS_READING),
        "interests_sports": flags_to_list(cb.INTERESTS_SPORTS),
        "interests_travel": flags_to_list(cb.INTERESTS_TRAVEL),
        "vehicle_styles": flags_to_list(cb.VEHICLE_STYLES),
        "vehicle_fuels": flags_to_list(cb.VEHICLE_FUELS),
        "financial_health": F.col("fin_health"),
        "credit_cards": flags_to_list(cb.CREDIT_CARDS),
        "investments": flags_to_list(cb.INVESTMENTS),
        "loaded_at": F.current_timestamp(),
    }


SPINE_COLUMNS = [
    "household_id", "hh_id", "person_id", "snapshot_date", "gender", "age", "age_bucket",
    "ethnicity_code", "education", "marital_status", "state", "postcode", "county",
    "occupation_code", "job_title_code", "home_ownership_code", "home_ownership", "income_range",
    "income", "income_bucket", "net_worth_range", "net_worth", "net_worth_bucket",
    "home_value_range", "household_size", "child_age_group", "number_of_children",
    "presence_of_children", "interests_general", "interests_reading", "interests_sports",
    "interests_travel", "vehicle_styles", "vehicle_fuels", "financial_health", "credit_cards",
    "investments", "loaded_at",
]


def decode_spine(rep_profiles: DataFrame, as_of: dt.date | str | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Decode representative profiles into spine columns (all, or ``columns``).

    A household without a profile row reaches here with NULL profile columns
    from the left join, so copied codes stay NULL, lists become '' and
    indicators 0.
    """
    exprs = _spine_columns(as_of_column(as_of))
    names = columns or SPINE_COLUMNS
    return rep_profiles.select(*[exprs[n].alias(n) for n in names])


def household_spine(id_links: DataFrame, profiles: DataFrame,
                    as_of: dt.date | str | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """The household spine: one decoded attribute row per household."""
    return decode_spine(representative_profiles(id_links, profiles), as_of, columns)


def individual_mart(spine: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Individual-grain mart: defaults for unknowns, unit weight, placeholders."""
    homeowner = (F.when(F.col("home_ownership") == "Homeowner", F.lit(1))
                 .when(F.col("home_ownership") == "Renter", F.lit(0)))
    return spine.select(
        F.col("household_id").alias("individual_id"),
        "household_id",
        as_of_column(as_of).alias("snapshot_date"),
        F.lit(1.0).cast("double").alias("weight"),
        fill_unknown("gender", cb.DEFAULT_GENDER).alias("gender"),
        fill_unknown("ethnicity_code", cb.DEFAULT_UNKNOWN).alias("ethnicity"),
        fill_unknown("education", cb.DEFAULT_UNKNOWN).alias("education"),
        fill_unknown("marital_status", cb.DEFAULT_UNKNOWN).alias("marital_status"),
        fill_unknown("state", cb.DEFAULT_UNKNOWN, blank=True).alias("state"),
        typed_null("string").alias("zip_code"),
        "age", "age_bucket", "income", "income_bucket",
        homeowner.cast("int").alias("homeowner"),
        "occupation_code", "vehicle_styles",
        *[typed_null("string").alias(c) for c in ("maids", "ips", "emails", "phones")],
    )


def household_mart(spine: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Household-grain mart: unit weights, homeowner indicator, income, children."""
    homeowner = (F.when(F.col("home_ownership") == "Homeowner", F.lit(1))
                 .when(F.col("home_ownership") == "Renter", F.lit(0)))
    return spine.select(
        "household_id",
        F.lit(1.0).cast("double").alias("weight"),
        F.lit(1.0).cast("double").alias("hh_weight"),
        homeowner.cast("int").alias("homeowner"),
        "income", "income_bucket", "child_age_group", "number_of_children",
        "presence_of_children", "household_size",
        F.col("home_value_range").alias("median_home_value"),
        as_of_column(as_of).alias("snapshot_date"),
    )


def purchase_mart(rep_profiles: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Purchase mart from the representative profiles."""
    return rep_profiles.select(
        "household_id",
        flags_to_list(cb.CATEGORIES_PURCHASED).alias("categories_purchased"),
        any_flag(cb.CATEGORY_FLAGS, cb.YES_Y).alias("any_category"),
        pairs_to_list(cb.SPEND_PAIRS).alias("purchase_buckets"),
        *cb.SPEND_ESTIMATES,
        flags_to_list(cb.CHANNELS).alias("channels"),
        flags_to_list(cb.PAYMENT_METHODS).alias("payment_methods"),
        F.when(F.col("buy_coupon") == cb.YES_A, F.lit(1)).otherwise(F.lit(0)).alias("is_coupon_user"),
        first_flag(cb.SHOPPING_FREQUENCY, cb.YES_Y).alias("shopping_frequency"),
        as_of_column(as_of).alias("snapshot_date"),
    )


def media_mart(rep_profiles: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Media mart: one mixed-token label list and a cord-cutter indicator."""
    return rep_profiles.select(
        "household_id",
        flags_to_list(cb.MEDIA_LABELS).alias("media_labels"),
        F.when(F.col("cord_cutter") == cb.YES_Y, F.lit(1)).otherwise(F.lit(0)).alias("cord_cutter"),
        as_of_column(as_of).alias("snapshot_date"),
    )
