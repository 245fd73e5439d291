"""Reports over the tables of a built warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.schema import DAY, TABLE_SCHEMAS
from adfunnel.sources.days import DayRange
from adfunnel.sources.warehouse import Warehouse

#: The measure that adds up over a mart's groups.
MART_TOTALS = {
    "dm_customer_sources": "total_count", "dm_customer_cube": "total_count", "dm_exposure_sources": "exposure_count",
    "dm_exposure_cube": "exposure_count", "dm_click_cube": "total_count", "dm_register_users": "new_user_count",
}
#: Columns of the scoreboard, and the mart each comes from.
_SCORES = {"target_rows": "dm_customer_sources", "exposure_pairs": "dm_exposure_sources",
           "click_credits": "dm_click_cube", "new_users": "dm_register_users"}


def daily_scoreboard(wh: Warehouse) -> DataFrame:
    """Each day's funnel per source and channel, from the marts: target rows, exposure pairs, click credits and new
    users. A mart without rows for a group counts 0 there; NULL is a group value like any other."""
    group = [DAY, "sources", "channels"]
    parts = reduce(DataFrame.unionByName, (
        wh.read(mart).select(*group, F.lit(score).alias("score"), F.col(MART_TOTALS[mart]).alias("value"))
        for score, mart in _SCORES.items()))
    return parts.groupBy(*group).agg(*(
        F.coalesce(F.sum(F.when(F.col("score") == s, F.col("value"))), F.lit(0)).alias(s) for s in _SCORES))


def table_day_totals(wh: Warehouse, tables: Sequence[str] = tuple(TABLE_SCHEMAS), days: DayRange | None = None) -> DataFrame:
    """One row for each table and day that has rows: `row_count`, and for marts the `total` of the measure that adds up."""
    def of(table: str) -> DataFrame:
        total = F.sum(MART_TOTALS[table]) if table in MART_TOTALS else F.lit(None).cast("long")
        return wh.read(table, days).groupBy(DAY).agg(F.count(F.lit(1)).alias("row_count"), total.alias("total")).select(
            F.lit(table).alias("table_name"), DAY, "row_count", "total")
    return reduce(DataFrame.unionByName, map(of, tables))
