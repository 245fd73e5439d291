"""Daily marts (the DM layer).

Every mart groups by `bdp_day`, so one job covers any number of days. The "cubes" are
single finest-grain groupings: no subtotal rows, and NULL is a group value of its own.

The exposure and click marts are defined over the many-to-many device-key pairing,
but they never build it: each side is first reduced to a count per device key (and
mart dimensions), the two small sides are joined, and pair counts are sums of
products. A hot device then costs m + n rows instead of m x n, and the distinct
devices of a group are simply its joined rows, since those are unique per device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.operators.joins import keyed
from adfunnel.schema import DAY, DEVICE_KEY

_CUBE_DIMS = ["age_range", "gender", "area_code"]


def customer_sources(customer: DataFrame) -> DataFrame:
    """Targeted reach by source, channel and device type: distinct devices and rows with a device."""
    return (customer.groupBy("sources", "channels", "device_type", DAY)
            .agg(F.count_distinct("device_num").alias("user_count"),
                 F.count("device_num").alias("total_count"))
            .select("sources", "channels", "device_type", "user_count", "total_count", DAY))


def customer_cube(profile: DataFrame) -> DataFrame:
    """Targeted reach by source, channel, device type, age band, gender and area."""
    keys = ["sources", "channels", "device_type", *_CUBE_DIMS]
    # Dealt out by group, as devices hardly repeat within one: counting them then moves no row again.
    return (profile.select(*keys, "device_num", DAY).repartition(*keys, DAY).groupBy(*keys, DAY)
            .agg(F.count_distinct("device_num").alias("user_count"),
                 F.count("device_num").alias("total_count"))
            .select(*keys, "user_count", "total_count", DAY))


def _counted_by_device(profile: DataFrame, dims: list[str], count: Column) -> DataFrame:
    """Customer rows counted per device key and `dims`. They are dealt out by the device key alone, which serves both
    the grouping and the join with stage rows, so that they move once."""
    rows = keyed(profile).select(*DEVICE_KEY, *dims)
    if dims:
        rows = rows.repartition(*DEVICE_KEY)
    return rows.groupBy(*DEVICE_KEY, *dims).agg(count)


def _exposure_measures(exposure: DataFrame, profile: DataFrame, dims: list[str]) -> DataFrame:
    m = keyed(exposure).groupBy(*DEVICE_KEY).agg(F.count(F.lit(1)).alias("m"))
    n = _counted_by_device(profile, dims, F.count(F.lit(1)).alias("n"))
    keys = ["sources", "channels", "device_type", *dims]
    measures = (m.join(n, DEVICE_KEY, "inner")
                .groupBy(*keys, DAY)
                .agg(F.sum(F.col("m") * F.col("n")).alias("exposure_count"),
                     F.count(F.lit(1)).alias("devices")))
    return measures.select(
        *keys, "exposure_count",
        (F.col("devices").cast("double") / F.col("exposure_count").cast("double")).alias("exposure_rates"),
        DAY)


def exposure_sources(exposure: DataFrame, profile: DataFrame) -> DataFrame:
    """Exposure pairs by source, channel and device type; rate = distinct devices / pairs."""
    return _exposure_measures(exposure, profile, [])


def exposure_cube(exposure: DataFrame, profile: DataFrame) -> DataFrame:
    """Exposure pairs by source, channel, device type and the customer row's age band, gender, area."""
    return _exposure_measures(exposure, profile, _CUBE_DIMS)


def click_cube(click: DataFrame, profile: DataFrame) -> DataFrame:
    """Click pairs credited to every ad targeted at the key; pairs with a NULL ad count 0."""
    m = keyed(click).groupBy(*DEVICE_KEY).agg(F.count(F.lit(1)).alias("m"))
    n = _counted_by_device(profile, ["age_range", "aid"], F.count("aid").alias("n_aid"))
    return (m.join(n, DEVICE_KEY, "inner")
            .groupBy("sources", "channels", "age_range", "aid", DAY)
            .agg(F.sum(F.col("m") * F.col("n_aid")).alias("total_count"))
            .select("sources", "channels", "age_range", "aid", "total_count", DAY))


def register_users(register: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct registered account ids that exist in the account table, by platform, source, channel.

    `platform` is the registration row's device type. Account creation time is not
    used, so an account registered on two days counts on both.
    """
    accounts = users.where(F.col("user_id").isNotNull()).select("user_id")
    matched = register.where(F.col("user_id").isNotNull()).join(accounts, "user_id", "left_semi")
    return (matched.groupBy(F.col("device_type").alias("platform"), "sources", "channels", DAY)
            .agg(F.count_distinct("user_id").alias("new_user_count"))
            .select("platform", "sources", "channels", "new_user_count", DAY))
