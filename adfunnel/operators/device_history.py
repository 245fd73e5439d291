"""History of each device's type and area: one row for each period in which both stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.schema import DAY

_STATE = ["device_type", "area_code"]


def daily_states(customer: DataFrame) -> DataFrame:
    """Each device's last state of every day, from target-customer detail rows: that of the greatest `ct` (NULL lowest),
    ties by greatest type, then area. Rows that lack the device, its type or its area say nothing."""
    known = customer.dropna(subset=["device_num", *_STATE])
    return (known.groupBy("device_num", DAY).agg(F.max(F.struct("ct", *_STATE)).alias("last"))
            .select("device_num", F.col(DAY).alias("valid_from"), *(F.col(f"last.{c}") for c in _STATE)))


def extended_periods(open_periods: DataFrame, states: DataFrame) -> DataFrame:
    """The periods that still last, `open_periods`, carried on by the states of later days:
    `device_num, device_type, area_code, valid_from, valid_to`, where `valid_to` is NULL for the last one.

    Both inputs have `device_num, device_type, area_code, valid_from`. A state that repeats the one before it starts no
    new period. States of days already covered change nothing if they are the same as before.
    """
    columns = ["device_num", *_STATE, "valid_from"]
    # An open period comes before the states of its own first day, which a rerun brings again.
    rows = open_periods.select(*columns, F.lit(0).alias("new")).unionByName(states.select(*columns, F.lit(1).alias("new")))
    order = Window.partitionBy("device_num").orderBy("valid_from", "new")
    state = F.struct(*_STATE)
    changes = rows.withColumn("before", F.lag(state).over(order)).where(F.col("before").isNull() | (F.col("before") != state))
    return changes.select(*columns, F.lead("valid_from").over(order).alias("valid_to"))
