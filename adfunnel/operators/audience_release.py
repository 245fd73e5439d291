"""Audience numbers that can be handed on: no group is smaller than a given number of devices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Digits of the area code that each round keeps.
_ROUNDS = (6, 4, 2, 0)


def audience_safe_release(profile: DataFrame, least_devices: int = 10) -> DataFrame:
    """Devices and rows of audience groups by `age_range, gender, area`, each with at least `least_devices` devices.

    Groups that are too small are merged into wider areas: first whole six-digit codes, then their first 4, 2 and 0
    digits. A round only sees what none before it released; what is left in the end is withheld. Other
    codes take part in the last round only. Rows without a device don't count.
    """
    known = F.coalesce(F.col("area_code").rlike(r"^[0-9]{6}\z"), F.lit(False))
    rest = (profile.where(F.col("device_num").isNotNull())
            .groupBy("age_range", "gender", F.when(known, F.col("area_code")).alias("code"), "device_num")
            .agg(F.count(F.lit(1)).alias("rows")))
    released = []
    for digits in _ROUNDS:
        area = F.substring("code", 1, digits) if digits else F.lit("")
        rest = rest.withColumn("area", area)
        groups = rest.where(F.col("area").isNotNull()).groupBy("age_range", "gender", "area").agg(
            F.count_distinct("device_num").alias("devices"), F.sum("rows").alias("total_count")).where(F.col("devices") >= least_devices)
        groups = groups.checkpoint()
        released.append(groups)
        out = groups.select(F.col("age_range").alias("a"), F.col("gender").alias("g"), F.col("area").alias("r"))
        same = F.col("age_range").eqNullSafe(F.col("a")) & F.col("gender").eqNullSafe(F.col("g")) & (F.col("area") == F.col("r"))
        rest = rest.join(out, same, "left_anti")
    return reduce(DataFrame.unionByName, released)
