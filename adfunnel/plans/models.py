"""Model jobs: propensity scores of held-out days and device behaviour segments."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators import detail, models
from adfunnel.sources.inputs import read_session_log, read_users
from adfunnel.sources.warehouse import shared_scratch_dir


def holdout_start(log: DataFrame, holdout_days: int) -> str:
    """First day of the last `holdout_days` landing days of the log."""
    last = log.agg(F.max("bdp_day")).first()[0]
    return (date.fromisoformat(last) - timedelta(days=holdout_days - 1)).isoformat()


def click_propensity_scores(spark: SparkSession, tables_dir: str, split_day: str | None = None,
                            holdout_days: int = 7, as_of_year: int | None = None) -> DataFrame:
    """Learn click probability of exposed sessions before `split_day`; score sessions from it on.

    Without `split_day`, the last `holdout_days` landing days of the log are held out.
    """
    shared_scratch_dir(spark)
    log = read_session_log(spark, tables_dir)
    split_day = split_day or holdout_start(log, holdout_days)
    return models.click_propensity(log, detail.dw_customer(log, as_of_year), split_day)


def register_propensity_scores(spark: SparkSession, tables_dir: str, split_day: str | None = None,
                               holdout_days: int = 7, as_of_year: int | None = None) -> DataFrame:
    """Learn which clicked sessions register an existing account; score sessions from `split_day` on.

    A registration counts when its account id is in the account table. Without
    `split_day`, the last `holdout_days` landing days of the log are held out.
    """
    shared_scratch_dir(spark)
    log = read_session_log(spark, tables_dir)
    split_day = split_day or holdout_start(log, holdout_days)
    register = detail.dw_register(log)
    accounts = read_users(spark, tables_dir).where(F.col("user_id").isNotNull()).select("user_id")
    matched = register.join(accounts, "user_id", "left_semi").select(
        "release_session", "release_status", "device_num", "device_type", "sources", "channels",
        F.lit(None).cast("string").alias("exts"), "ct", "bdp_day")
    funnel = log.where(F.col("release_status") != "06").unionByName(matched)
    return models.register_propensity(funnel, detail.dw_customer(log, as_of_year), split_day)


def device_behavior_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Segment devices by funnel activity, source spread and timing with k-means."""
    shared_scratch_dir(spark)
    return models.behaviour_segments(models.device_features(read_session_log(spark, tables_dir)), k)
