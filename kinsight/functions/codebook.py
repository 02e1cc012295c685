"""The default codebook: decoding rules for the wide coded profile.

The decoders in :mod:`kinsight.functions.decode` are generic; this module
holds the rules as plain data so a caller can supply another codebook.
"""

from __future__ import annotations

YES_Y = "Y"
YES_A = "A"

# Age flags in priority order: (column suffix, age midpoint, age bucket 1-7).
# Narrow bands oldest first, then ten-year bands, then broad bands.
AGE_RULES = [
    ("95_99", 97, 7), ("90_94", 92, 7), ("85_89", 87, 7), ("80_84", 82, 7),
    ("75_79", 77, 7), ("70_74", 72, 6), ("65_69", 67, 6), ("55_59", 57, 5),
    ("50_54", 52, 4), ("45_49", 47, 4), ("40_44", 42, 3), ("35_39", 37, 3),
    ("30_34", 32, 2), ("25_29", 27, 2), ("21_24", 23, 1), ("19_24", 22, 1),
    ("18_20", 19, 1), ("55_64", 60, 5), ("45_54", 50, 4), ("35_44", 40, 3),
    ("25_34", 30, 2), ("18_24", 21, 1), ("65_plus", 75, 7), ("75_plus", 80, 7),
    ("35_54", 45, 4), ("25_49", 37, 3), ("18_49", 34, 3), ("18_39", 29, 2),
    ("18_34", 26, 2),
]

# Known code letters.
ETHNICITY_CODES = [chr(c) for c in range(ord("A"), ord("O") + 1)]
OCCUPATION_CODES = [chr(c) for c in range(ord("A"), ord("I") + 1)]
JOB_TITLE_CODES = [chr(c) for c in range(ord("A"), ord("H") + 1)]

# Education flags, highest first, with their labels (the lowest two share one).
EDUCATION_RULES = [
    ("edu_graduate", "Graduate"),
    ("edu_bachelor", "College"),
    ("edu_some_college", "Some College"),
    ("edu_high_school", "High School"),
    ("edu_less_hs", "High School"),
]
MARITAL_RULES = [("is_married", "Married"), ("is_single", "Single")]

OWNERSHIP = {"A": "Homeowner", "B": "Renter"}

# Income code: dollar midpoint and bucket.
INCOME_MIDPOINT = {
    "A": 13000, "B": 30000, "C": 42500, "D": 62500, "E": 87500, "F": 125000, "G": 175000,
}
INCOME_BUCKET = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6, "G": 7}

# Net worth code, highest first: midpoint and the coarser letter band.
NET_WORTH_MIDPOINT = {
    "A": 7500000, "B": 3750000, "C": 1750000, "D": 875000, "E": 625000, "F": 375000,
    "G": 175000, "H": 87500, "I": 62500, "J": 37500, "K": 12500,
}
NET_WORTH_BAND = {
    "A": "I", "B": "I", "C": "I", "D": "I", "E": "I", "F": "H", "G": "G",
    "H": "F", "I": "F", "J": "E", "K": "D",
}

# Children: age-group labels (yes is 'A'), count flags, presence flags.
CHILD_AGE_GROUPS = [
    ("kid_0_3", "0-3"), ("kid_4_6", "4-6"), ("kid_tween", "Tween"), ("kid_teen", "Teen"),
]
CHILD_COUNT_RULES = [("kid_two_plus", "2+"), ("kid_one", "1")]
CHILD_FLAGS = ["kid_0_3", "kid_4_6", "kid_tween", "kid_teen", "kid_one", "kid_two_plus"]


def _labelled(cols: list[str], prefix: str, yes: str) -> list[tuple[str, str, str]]:
    """Rules whose label is the column name without its prefix."""
    return [(c, c[len(prefix):], yes) for c in cols]


# Label lists (column, label, yes token), in output order.
INTERESTS_GENERAL = _labelled(
    ["int_crafts", "int_audiobooks", "int_reading", "int_gardening", "int_cooking",
     "int_fitness", "int_photography", "int_boating"], "int_", YES_A)
INTERESTS_READING = _labelled(["int_reading", "int_audiobooks"], "int_", YES_A)
INTERESTS_SPORTS = _labelled(
    ["spt_golf", "spt_running", "spt_fishing", "spt_skiing"], "spt_", YES_A)
INTERESTS_TRAVEL = _labelled(
    ["trv_cruise", "trv_international", "trv_domestic", "trv_rv"], "trv_", YES_A)
VEHICLE_STYLES = _labelled(["veh_suv", "veh_pickup", "veh_sedan", "veh_luxury"], "veh_", YES_Y)
VEHICLE_FUELS = _labelled(["veh_hybrid", "veh_electric"], "veh_", YES_Y)
CREDIT_CARDS = _labelled(["card_premium", "card_store", "card_travel"], "card_", YES_A)
INVESTMENTS = _labelled(["inv_stocks", "inv_real_estate", "inv_retirement"], "inv_", YES_A)

# Purchase mart.
CATEGORY_FLAGS = ["cat_apparel", "cat_electronics", "cat_grocery", "cat_pet", "cat_toys",
                  "cat_supplements"]
CATEGORIES_PURCHASED = _labelled(CATEGORY_FLAGS, "cat_", YES_Y)
CHANNELS = _labelled(["chn_online", "chn_instore"], "chn_", YES_Y)
PAYMENT_METHODS = _labelled(["pay_cash", "pay_credit", "pay_mobile"], "pay_", YES_Y)
SPEND_PAIRS = [
    ("spend_clothing", "Clothing"), ("spend_dining", "Dining"), ("spend_travel", "Travel"),
    ("spend_electronics", "Electronics"), ("spend_donations", "Donations"),
]
SPEND_ESTIMATES = ["est_grocery_usd", "est_apparel_usd", "est_travel_usd"]
SHOPPING_FREQUENCY = [("freq_instore_high", "Frequent In-Store"),
                      ("freq_online_high", "Frequent Online")]

# Media mart: one list mixing both yes tokens; the token is per column.
MEDIA_LABELS = (
    _labelled(["med_streaming_a", "med_sports_net_a", "med_gamer_a"], "med_", YES_A)
    + _labelled(["med_streaming_y", "med_news_y", "med_podcast_y"], "med_", YES_Y)
)

# Mart defaults for unknown values.
DEFAULT_GENDER = "UNDETERMINED"
DEFAULT_UNKNOWN = "Unknown"
