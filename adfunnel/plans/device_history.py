"""The stored history of device states, extended by new days of the log.

The table is partitioned by the day that ended a period, and periods that still last lie in a partition of their own.
New days read only that partition and the log's new days, and rewrite it together with the periods that they end, in one
commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.operators import detail
from adfunnel.operators.device_history import daily_states, extended_periods
from adfunnel.plans.layers import open_warehouse
from adfunnel.schema import DAY
from adfunnel.sources.days import optional_range
from adfunnel.sources.inputs import Database, read_session_log
from adfunnel.sources.warehouse import Warehouse

HISTORY = "device_history"
_OPEN = "open"
_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("device_num", "device_type", "area_code", "valid_from", DAY)])


def extend_device_history(wh: Warehouse, customer: DataFrame) -> None:
    """Extend the history by target-customer detail rows of days after those it covers. A repeated extension by the
    same latest day changes nothing."""
    lasting = wh.read(HISTORY, schema=_SCHEMA).where(F.col(DAY) == _OPEN)
    periods = extended_periods(lasting, daily_states(customer))
    wh.write(periods.withColumn(DAY, F.coalesce("valid_to", F.lit(_OPEN))), HISTORY, schema=_SCHEMA)


def read_device_history(wh: Warehouse) -> DataFrame:
    """All periods: `device_num, device_type, area_code, valid_from, valid_to` (NULL while a period lasts)."""
    return wh.read(HISTORY, schema=_SCHEMA).select(
        "device_num", "device_type", "area_code", "valid_from", F.when(F.col(DAY) != _OPEN, F.col(DAY)).alias("valid_to"))


def device_profile_history(spark: SparkSession, tables: str | Database, warehouse: str | Warehouse | None = None,
                           begin: str | None = None, end: str | None = None) -> DataFrame:
    """Extend the history table by a day range of the log (all days by default) and return it."""
    wh = open_warehouse(spark, warehouse, "device-history")
    extend_device_history(wh, detail.dw_customer(read_session_log(spark, tables, optional_range(begin, end))))
    return read_device_history(wh)
