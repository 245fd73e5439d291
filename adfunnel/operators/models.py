"""Learned views of the funnel: propensity scores and behaviour segments.

Feature tables are built with DataFrame aggregations (one row per session or device);
models are Spark ML estimators, so training is distributed over the feature rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.clock import utc_hour
from adfunnel.functions.identity import age_band
from adfunnel.schema import DAY, STAGE_CLICK, STAGE_CUSTOMER, STAGE_EXPOSURE, STAGE_REGISTER

SESSION_FEATURES = ["sources", "channels", "device_type", "hour", "age_range", "gender", "area_code"]
_MISSING = "<none>"


def _category(col: F.Column) -> F.Column:
    """A non-empty category name for any value, NULL and '' included."""
    return F.coalesce(F.concat(F.lit("="), col), F.lit(_MISSING))


def _earliest(cols: list) -> F.Column:
    """The struct of `cols` from the row with the smallest ct (rows without ct last)."""
    return F.min_by(F.struct(*cols), F.struct(F.col("ct").isNull(), F.col("ct")))


def session_features(log: DataFrame, customer: DataFrame, anchor_stage: str, label_stage: str) -> DataFrame:
    """One row per session with an `anchor_stage` row: categorical features, label and anchor day.

    Placement features come from the earliest anchor row, audience features from the
    session's earliest target-customer row (NULL without one); the label is 1 when the
    session also has a `label_stage` row.
    """
    sessions = log.where(F.col("release_session").isNotNull())
    anchor = (sessions.where(F.col("release_status") == anchor_stage)
              .groupBy("release_session")
              .agg(_earliest([F.col("sources"), F.col("channels"), F.col("device_type"),
                              utc_hour("ct").cast("string").alias("hour"), F.col(DAY)]).alias("a")))
    audience = (customer.where(F.col("release_session").isNotNull())
                .groupBy("release_session")
                .agg(_earliest([age_band("age").alias("age_range"), F.col("gender").cast("string").alias("gender"),
                                F.col("area_code")]).alias("c")))
    labelled = (sessions.where(F.col("release_status") == label_stage)
                .select("release_session").distinct().withColumn("label", F.lit(1.0)))
    feats = (anchor.join(audience, "release_session", "left")
             .join(labelled, "release_session", "left"))
    return feats.select(
        "release_session",
        *[_category(F.col(f"a.{c}")).alias(c) for c in ["sources", "channels", "device_type", "hour"]],
        *[_category(F.col(f"c.{c}")).alias(c) for c in ["age_range", "gender", "area_code"]],
        F.coalesce(F.col("label"), F.lit(0.0)).alias("label"),
        F.col(f"a.{DAY}").alias("anchor_day"))


def fit_and_score(features: DataFrame, split_day: str, reg_param: float = 0.01) -> DataFrame:
    """Train a logistic regression on sessions anchored before `split_day`; score the rest.

    Categorical values are indexed and one-hot encoded; values first seen after the
    split fall into an 'unknown' slot. Labels of scored sessions are never read.
    """
    # Written once to the checkpoint folder: the indexer and every optimiser pass re-read it.
    features = features.checkpoint()
    train = features.where(F.col("anchor_day") < F.lit(split_day))
    test = features.where(F.col("anchor_day") >= F.lit(split_day)).drop("label")
    indexer = StringIndexer(inputCols=SESSION_FEATURES, outputCols=[f"{c}_ix" for c in SESSION_FEATURES],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in SESSION_FEATURES],
                            outputCols=[f"{c}_oh" for c in SESSION_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in SESSION_FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)
    scored = model.transform(test)
    return scored.select("release_session", vector_to_array("probability")[1].alias("score"))


def click_propensity(log: DataFrame, customer: DataFrame, split_day: str) -> DataFrame:
    """Click probability of exposed sessions anchored on or after `split_day`."""
    return fit_and_score(session_features(log, customer, STAGE_EXPOSURE, STAGE_CLICK), split_day)


def register_propensity(log: DataFrame, customer: DataFrame, split_day: str) -> DataFrame:
    """Registration probability of clicked sessions anchored on or after `split_day`."""
    return fit_and_score(session_features(log, customer, STAGE_CLICK, STAGE_REGISTER), split_day)


DEVICE_FEATURES = ["rows", "active_days", "sources", "share_target", "share_exposure", "share_click",
                   "share_register", "mean_hour", "night_share"]


def device_features(log: DataFrame) -> DataFrame:
    """Per device: volume, activity span, source spread, stage mix and time-of-day profile."""
    rows = log.where(F.col("device_num").isNotNull())
    hour = utc_hour("ct")

    def share(code: str) -> F.Column:
        return F.avg((F.col("release_status") == code).cast("double"))

    return rows.groupBy("device_num").agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.count_distinct(DAY).cast("double").alias("active_days"),
        F.count_distinct("sources").cast("double").alias("sources"),
        F.coalesce(share(STAGE_CUSTOMER), F.lit(0.0)).alias("share_target"),
        F.coalesce(share(STAGE_EXPOSURE), F.lit(0.0)).alias("share_exposure"),
        F.coalesce(share(STAGE_CLICK), F.lit(0.0)).alias("share_click"),
        F.coalesce(share(STAGE_REGISTER), F.lit(0.0)).alias("share_register"),
        F.coalesce(F.avg(hour.cast("double")), F.lit(12.0)).alias("mean_hour"),
        F.coalesce(F.avg((hour < 6).cast("double")), F.lit(0.0)).alias("night_share"))


def behaviour_segments(features: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """K-means segments over standardised device features (volume on a log scale)."""
    feats = (features.withColumn("rows", F.log1p("rows"))
             .withColumn("active_days", F.log1p("active_days")).checkpoint())
    assembler = VectorAssembler(inputCols=DEVICE_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    return model.transform(feats).select("device_num", F.col("segment").cast("int").alias("segment"),
                                         *[F.col(c) for c in DEVICE_FEATURES])
