"""Funnel measures: stage volumes, session depth and conversion, timing and sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.clock import hour_start_ms, utc_hour
from adfunnel.functions.codes import is_valid_stage
from adfunnel.schema import DAY, STAGE_CLICK, STAGE_CUSTOMER, STAGE_EXPOSURE, STAGE_REGISTER



def funnel_stage_counts(log: DataFrame) -> DataFrame:
    """Per day and raw stage text: rows, distinct devices and distinct sessions."""
    return (log.groupBy(DAY, "release_status")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("device_num").alias("devices"),
                 F.count_distinct("release_session").alias("sessions")))


def session_funnel_depth(log: DataFrame) -> DataFrame:
    """Per session: first landing day, deepest valid stage, distinct valid stages and rows."""
    valid_code = F.when(is_valid_stage("release_status"), F.col("release_status"))
    per_code = (log.where(F.col("release_session").isNotNull())
                .groupBy("release_session", valid_code.alias("code"))
                .agg(F.min(DAY).alias("first_day"), F.count(F.lit(1)).alias("rows")))
    return (per_code.groupBy("release_session")
            .agg(F.min("first_day").alias("first_day"),
                 F.max("code").alias("max_stage"),
                 F.count("code").cast("int").alias("stages"),
                 F.sum("rows").alias("rows")))


def funnel_conversion_rates(log: DataFrame) -> DataFrame:
    """Sessions targeted, exposed, clicked and registered per day, source and channel, with step rates."""
    steps = [STAGE_CUSTOMER, STAGE_EXPOSURE, STAGE_CLICK, STAGE_REGISTER]
    present = (log.where(F.col("release_session").isNotNull() & F.col("release_status").isin(steps))
               .select(DAY, "sources", "channels", "release_session", "release_status")
               .distinct())

    def sessions_at(code: str) -> F.Column:
        return F.count(F.when(F.col("release_status") == code, F.lit(1)))

    counts = present.groupBy(DAY, "sources", "channels").agg(
        sessions_at(STAGE_CUSTOMER).alias("targeted"), sessions_at(STAGE_EXPOSURE).alias("exposed"),
        sessions_at(STAGE_CLICK).alias("clicked"), sessions_at(STAGE_REGISTER).alias("registered"))
    return counts.select(
        DAY, "sources", "channels", "targeted", "exposed", "clicked", "registered",
        F.try_divide(F.col("clicked").cast("double"), F.col("exposed")).alias("click_rate"),
        F.try_divide(F.col("registered").cast("double"), F.col("clicked")).alias("register_rate"))


def session_outcomes(log: DataFrame) -> DataFrame:
    """Exposed sessions with a flag telling whether they were also clicked."""
    return (log.where(F.col("release_session").isNotNull()
                      & F.col("release_status").isin(STAGE_EXPOSURE, STAGE_CLICK))
            .groupBy("release_session")
            .agg(F.max((F.col("release_status") == STAGE_EXPOSURE).cast("int")).alias("exposed"),
                 F.max((F.col("release_status") == STAGE_CLICK).cast("int")).alias("clicked"))
            .where(F.col("exposed") == 1)
            .select("release_session", "clicked"))


def click_through_by_segment(log: DataFrame, profile_with_session: DataFrame) -> DataFrame:
    """Click-through of exposed sessions per (source, age band, gender) of the session's own 01 rows."""
    segments = (profile_with_session.where(F.col("release_session").isNotNull())
                .select("release_session", "sources", "age_range", "gender").distinct())
    joined = session_outcomes(log).join(segments, "release_session", "inner")
    return (joined.groupBy("sources", "age_range", "gender")
            .agg(F.count(F.lit(1)).alias("exposed_sessions"), F.sum("clicked").cast("long").alias("clicked_sessions"))
            .select("sources", "age_range", "gender", "exposed_sessions", "clicked_sessions",
                    (F.col("clicked_sessions") / F.col("exposed_sessions")).alias("ctr")))


def session_time_to_click(log: DataFrame) -> DataFrame:
    """Per session with an exposure and a click: first exposure time, first click time, delay."""
    rows = log.where(F.col("release_session").isNotNull() & F.col("ct").isNotNull()
                     & F.col("release_status").isin(STAGE_EXPOSURE, STAGE_CLICK))
    firsts = rows.groupBy("release_session").agg(
        F.min(F.when(F.col("release_status") == STAGE_EXPOSURE, F.col("ct"))).alias("exposure_ct"),
        F.min(F.when(F.col("release_status") == STAGE_CLICK, F.col("ct"))).alias("click_ct"))
    return (firsts.where(F.col("exposure_ct").isNotNull() & F.col("click_ct").isNotNull())
            .select("release_session", "exposure_ct", "click_ct",
                    (F.col("click_ct") - F.col("exposure_ct")).alias("delay_ms")))


def device_stage_sequence(log: DataFrame) -> DataFrame:
    """Per device and day, its valid stage codes ordered by time (NULL times last), then by code.

    Events are sorted within each hour, so a device that fills the log is sorted by many tasks; the last
    step only joins the codes of the hours.
    """
    rows = log.where(F.col("device_num").isNotNull() & is_valid_stage("release_status"))
    event = F.struct(F.col("ct"), F.col("release_status").alias("code"))
    hours = (rows.groupBy("device_num", DAY, hour_start_ms("ct").alias("hour"))
             .agg(F.array_sort(F.collect_list(event)).alias("events")))
    part = F.struct(F.col("hour").isNull().alias("no_time"), F.col("hour"),
                    F.transform("events", lambda e: e["code"]).alias("codes"))
    seq = hours.groupBy("device_num", DAY).agg(F.array_sort(F.collect_list(part)).alias("parts"))
    stages = F.flatten(F.transform("parts", lambda p: p["codes"]))
    return (seq.select("device_num", DAY, stages.alias("stages"))
            .withColumn("rows", F.size("stages").cast("long")))


def hourly_traffic(log: DataFrame) -> DataFrame:
    """Rows per landing day, UTC event hour and valid stage code."""
    return (log.where(is_valid_stage("release_status"))
            .groupBy(DAY, utc_hour("ct").alias("hour"), "release_status")
            .agg(F.count(F.lit(1)).alias("rows")))
