"""Account-centred views of registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.schema import DAY



def _accounts(users: DataFrame) -> DataFrame:
    return users.where(F.col("user_id").isNotNull()).select("user_id")


def registration_latency(register: DataFrame, users: DataFrame) -> DataFrame:
    """Per matched account: first registration time, earliest creation time, and their difference."""
    first_reg = (register.where(F.col("user_id").isNotNull() & F.col("ct").isNotNull())
                 .groupBy("user_id").agg(F.min("ct").alias("first_register_ct")))
    created = (users.where(F.col("user_id").isNotNull() & F.col("ctime").isNotNull())
               .groupBy("user_id").agg(F.min("ctime").alias("ctime")))
    return (first_reg.join(created, "user_id")
            .select("user_id", "first_register_ct", "ctime",
                    (F.col("ctime") - F.col("first_register_ct")).alias("latency_ms")))


def new_users_first_seen(register: DataFrame, users: DataFrame) -> DataFrame:
    """New accounts per day, each counted once on the first day a registration names it."""
    matched = register.where(F.col("user_id").isNotNull()).join(_accounts(users), "user_id", "left_semi")
    first = matched.groupBy("user_id").agg(F.min(DAY).alias(DAY))
    return first.groupBy(DAY).agg(F.count(F.lit(1)).alias("new_users"))


def device_account_links(register: DataFrame) -> DataFrame:
    """Devices that registered two or more distinct account ids, with first and last day seen."""
    rows = register.where(F.col("device_num").isNotNull() & F.col("user_id").isNotNull())
    per_account = rows.groupBy("device_num", "user_id").agg(
        F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day"))
    per_device = per_account.groupBy("device_num").agg(
        F.count(F.lit(1)).alias("accounts"), F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"))
    return per_device.where(F.col("accounts") >= 2)
