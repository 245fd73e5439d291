"""Audience and reach reports over target-customer and exposure rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.schema import DAY

_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def top_per_day(counts: DataFrame, k: int, order: list) -> DataFrame:
    """The first `k` rows of each day under `order`, numbered from 1 in column `rank`.

    A `row_number() <= k` filter lets Spark place a partial group limit before the
    shuffle, so each task sends at most k rows per day instead of every candidate.
    """
    w = Window.partitionBy(DAY).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def hot_device_report(log: DataFrame, k: int = 10) -> DataFrame:
    """Each day's top-k devices by rows (ties by device id), with their share of rows with a device."""
    per_device = (log.where(F.col("device_num").isNotNull())
                  .groupBy(DAY, "device_num").agg(F.count(F.lit(1)).alias("rows")))
    per_day = per_device.groupBy(DAY).agg(F.sum("rows").alias("day_rows"))
    top = top_per_day(per_device, k, [F.col("rows").desc(), F.col("device_num").asc()])
    return (top.join(per_day, DAY)
            .select(DAY, F.col("rank").cast("int").alias("rank"), "device_num", "rows",
                    (F.col("rows") / F.col("day_rows")).alias("share")))


def top_sources_by_reach(customer: DataFrame, k: int = 3) -> DataFrame:
    """Each day's top-k (source, channel) pairs by distinct targeted devices."""
    reach = (customer.where(F.col("sources").isNotNull() & F.col("channels").isNotNull()
                            & F.col("device_num").isNotNull())
             .groupBy(DAY, "sources", "channels").agg(F.count_distinct("device_num").alias("reach")))
    top = top_per_day(reach, k, [F.col("reach").desc(), F.col("sources").asc(), F.col("channels").asc()])
    return top.select(DAY, F.col("rank").cast("int").alias("rank"), "sources", "channels", "reach")


def exposure_frequency_histogram(exposure: DataFrame) -> DataFrame:
    """Per day, how many devices had exactly n exposures, for each n that occurs."""
    per_device = (exposure.where(F.col("device_num").isNotNull())
                  .groupBy(DAY, "device_num").agg(F.count(F.lit(1)).alias("exposures")))
    return per_device.groupBy(DAY, "exposures").agg(F.count(F.lit(1)).alias("devices"))


def ad_targeting_reach(customer: DataFrame) -> DataFrame:
    """Per ad and day: distinct targeted devices and target rows naming the ad."""
    return (customer.where(F.col("aid").isNotNull())
            .groupBy("aid", DAY)
            .agg(F.count_distinct("device_num").alias("devices"), F.count(F.lit(1)).alias("target_rows")))


def creative_model_breakdown(customer: DataFrame) -> DataFrame:
    """Target rows and devices per creative, targeting model and model version, per day."""
    return (customer.groupBy("matter_id", "model_code", "model_version", DAY)
            .agg(F.count(F.lit(1)).alias("target_rows"), F.count_distinct("device_num").alias("devices")))


def area_demographics(profile: DataFrame) -> DataFrame:
    """Distinct targeted devices and rows per area, age band and gender over all days."""
    return (profile.groupBy("area_code", "age_range", "gender")
            .agg(F.count_distinct("device_num").alias("devices"), F.count(F.lit(1)).alias("target_rows")))


def geo_grid_density(customer: DataFrame) -> DataFrame:
    """Target rows and devices per one-degree cell of the payload's longitude and latitude."""
    ok = F.col("longitude").rlike(_PLAIN_DECIMAL) & F.col("latitude").rlike(_PLAIN_DECIMAL)
    cells = customer.where(ok).select(
        F.floor(F.col("longitude").cast("double")).try_cast("int").alias("lon_cell"),
        F.floor(F.col("latitude").cast("double")).try_cast("int").alias("lat_cell"),
        "device_num")
    return (cells.groupBy("lon_cell", "lat_cell")
            .agg(F.count(F.lit(1)).alias("target_rows"), F.count_distinct("device_num").alias("devices")))


def multi_day_reach(customer: DataFrame) -> DataFrame:
    """Distinct devices over the whole range per source, channel, device type, and active days."""
    return (customer.groupBy("sources", "channels", "device_type")
            .agg(F.count_distinct("device_num").alias("reach"),
                 F.count_distinct(F.when(F.col("device_num").isNotNull(), F.col(DAY)))
                 .cast("int").alias("active_days")))


def device_retention(customer: DataFrame, last_day: str) -> DataFrame:
    """Per first-targeting day: cohort devices, and how many were targeted again 1 and 7 days later.

    Each device carries the set of its targeted days, which is bounded by the length of
    the log's day span; retention after `last_day` is unknown and reported as NULL.
    """
    per_device = (customer.where(F.col("device_num").isNotNull())
                  .groupBy("device_num")
                  .agg(F.min(DAY).alias("cohort_day"), F.collect_set(DAY).alias("days")))

    def later(n: int) -> F.Column:
        return F.date_format(F.date_add(F.to_date("cohort_day"), n), "yyyy-MM-dd")

    flags = per_device.select(
        "cohort_day", later(1).alias("d1"), later(7).alias("d7"),
        F.array_contains("days", later(1)).cast("int").alias("back_d1"),
        F.array_contains("days", later(7)).cast("int").alias("back_d7"))
    cohorts = flags.groupBy("cohort_day", "d1", "d7").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("back_d1").alias("r1"), F.sum("back_d7").alias("r7"))
    return cohorts.select(
        "cohort_day", "devices",
        F.when(F.col("d1") <= F.lit(last_day), F.col("r1")).cast("long").alias("retained_d1"),
        F.when(F.col("d7") <= F.lit(last_day), F.col("r7")).cast("long").alias("retained_d7"))
