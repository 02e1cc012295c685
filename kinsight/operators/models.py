"""Learned audience models on Spark ML: lookalike expansion of a seed
segment and conversion propensity per household and campaign.

Features come from the spine's coded attributes (one-hot encoded) and, for
propensity, from the campaign and exposure counts. Training and scoring are distributed Spark
ML jobs (logistic regression); nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.session import checkpoint_root

ATTRIBUTES = ["gender", "age_bucket", "income_bucket", "education", "marital_status",
              "home_ownership", "net_worth_bucket", "presence_of_children", "state"]


def _level(c: str):
    """An attribute as text; NULL and '' become levels of their own."""
    v = F.col(c).cast("string")
    return F.when(v.isNull(), F.lit("(none)")).when(v == "", F.lit("(blank)")).otherwise(v)


def _attribute_frame(spine: DataFrame) -> DataFrame:
    """One row per household with attributes as text levels."""
    return spine.select("household_id", *[_level(c).alias(c) for c in ATTRIBUTES]).dropDuplicates(
        ["household_id"])


def _feature_stages(levels: list[str], numeric: list[str]) -> list:
    idx = [StringIndexer(inputCols=levels, outputCols=[f"{c}_ix" for c in levels],
                         handleInvalid="keep")]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in levels],
                        outputCols=[f"{c}_oh" for c in levels], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_oh" for c in levels] + numeric, outputCol="features")
    return [*idx, enc, asm]


def _materialized(frame: DataFrame) -> DataFrame:
    """Checkpoint a training frame so each solver pass reads stored rows.

    Without it every iteration would recompute the joins that built the
    frame; the checkpoint also survives a lost executor.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def _positive_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("score", vector_to_array("probability")[1])


def lookalike_training_frame(spine: DataFrame, seed_households: DataFrame) -> DataFrame:
    """Attributes of every household with label 1 for the seed audience."""
    seed = seed_households.select("household_id").distinct().withColumn("label", F.lit(1.0))
    return (_attribute_frame(spine).join(seed, "household_id", "left")
            .fillna(0.0, ["label"]))


def fit_lookalike(frame: DataFrame, reg: float = 0.01):
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=30)
    return Pipeline(stages=[*_feature_stages(ATTRIBUTES, []), lr]).fit(frame)


def lookalike_audience(spine: DataFrame, seed_households: DataFrame, reg: float = 0.01) -> DataFrame:
    """Score every non-seed household by resemblance to the seed audience.

    Columns: household_id, lookalike_score (probability of seed membership).
    """
    frame = _materialized(lookalike_training_frame(spine, seed_households))
    model = fit_lookalike(frame, reg)
    scored = _positive_probability(model.transform(frame.where(F.col("label") == 0.0)))
    return scored.select("household_id", F.col("score").alias("lookalike_score"))


def propensity_frame(exposure: DataFrame, spine: DataFrame) -> DataFrame:
    """Per (household, campaign): exposure counts, attributes, and the conversion label."""
    per_pair = (
        exposure.where(F.col("campaign_id").isNotNull())
        .groupBy("household_id", "campaign_id")
        .agg(F.count(F.lit(1)).cast("double").alias("impressions"),
             F.count_distinct("event_date").cast("double").alias("active_days"),
             F.max(F.col("has_conversion").cast("double")).alias("label"))
        .withColumn("log_impressions", F.log1p("impressions"))
    )
    return per_pair.join(_attribute_frame(spine), "household_id", "left").fillna("(none)", ATTRIBUTES)


def fit_propensity(frame: DataFrame, reg: float = 0.01):
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=30)
    stages = _feature_stages(["campaign_id", *ATTRIBUTES], ["log_impressions", "active_days"])
    return Pipeline(stages=[*stages, lr]).fit(frame)


def conversion_propensity(exposure: DataFrame, spine: DataFrame, reg: float = 0.01) -> DataFrame:
    """Propensity to convert for every exposed (household, campaign).

    Columns: household_id, campaign_id, impressions, has_conversion,
    propensity.
    """
    frame = _materialized(propensity_frame(exposure, spine))
    model = fit_propensity(frame, reg)
    scored = _positive_probability(model.transform(frame))
    return scored.select(
        "household_id", "campaign_id", F.col("impressions").cast("bigint").alias("impressions"),
        (F.col("label") == 1.0).alias("has_conversion"), F.col("score").alias("propensity"),
    )
