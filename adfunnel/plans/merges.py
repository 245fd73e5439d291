"""Incremental maintenance: upserting customer detail and merging late-landing rows.

Both rewrite only the day partitions they touch, by dynamic partition overwrite, and
empty a touched day that ends up with no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.operators import detail
from adfunnel.plans.layers import (
    DETAIL_TABLES, MART_TABLES, build_mart, load_detail, open_warehouse, table_day_counts,
)
from adfunnel.schema import DAY, DW_CUSTOMER_SCHEMA
from adfunnel.sources.days import DaySet, optional_range
from adfunnel.sources.inputs import read_session_log
from adfunnel.sources.warehouse import Warehouse

UPSERT_KEY = ["release_session", "release_status"]


def _days_of(df: DataFrame) -> DaySet:
    """The distinct landing days of `df` (a list bounded by the span of days)."""
    return DaySet.of(r[0] for r in df.select(DAY).distinct().collect())


def upsert_customer_rows(wh: Warehouse, incoming: DataFrame) -> DataFrame:
    """Upsert customer detail rows keyed by (release_session, release_status).

    A new row replaces every stored row with its key, on whatever day that row landed;
    among new rows of one key the latest `ct` wins (ties broken by a hash of the row).
    Stored rows whose key no new row has stay as they are, repeats included. Rows without a
    session have no key; they are added unless an equal row is stored. Days that lose all
    their rows are emptied. Returns the whole table.
    """
    table = "dw_customer"
    cols = DW_CUSTOMER_SCHEMA.fieldNames()
    existing, incoming = wh.read(table).select(*cols), incoming.select(*cols)
    keyed = incoming.where(F.col("release_session").isNotNull())
    keys = keyed.select(*UPSERT_KEY).distinct()
    replaced = existing.join(keys, UPSERT_KEY, "left_semi")
    days = _days_of(incoming.select(DAY).unionByName(replaced.select(DAY)))
    stored = existing.where(days.contains())
    kept = stored.join(keys, UPSERT_KEY, "left_anti").select(*cols)
    order = Window.partitionBy(*UPSERT_KEY).orderBy(F.col("ct").desc_nulls_last(), F.xxhash64(*cols).desc())
    newest = keyed.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")
    fresh = incoming.where(F.col("release_session").isNull()).exceptAll(stored.where(F.col("release_session").isNull()))
    # Written to the checkpoint folder first: the write replaces the very days it reads.
    merged = kept.unionByName(newest).unionByName(fresh).checkpoint()
    still = _days_of(merged)
    wh.write(merged, table, days)
    wh.clear_days(table, [d for d in days.days() if d not in still.members])
    return wh.read(table)


def dw_customer_upsert(spark: SparkSession, tables_dir: str, warehouse: str | Warehouse | None = None,
                       begin: str | None = None, end: str | None = None,
                       as_of_year: int | None = None) -> DataFrame:
    """Upsert the log's target-customer rows of a day range into the customer detail table."""
    wh = open_warehouse(spark, warehouse, "customer-upsert")
    log = read_session_log(spark, tables_dir, optional_range(begin, end))
    return upsert_customer_rows(wh, detail.dw_customer(log, as_of_year))


def merge_late_rows(spark: SparkSession, tables_dir: str, wh: Warehouse, late_log: DataFrame,
                    as_of_year: int | None = None) -> DaySet:
    """Refresh the days that late rows belong to, after the log in `tables_dir` has received them.

    Every table is rebuilt for the landing days found in `late_log` and for no others, from the log
    itself, so merging the same rows again changes nothing. Returns the refreshed days.
    """
    days = _days_of(late_log)
    if not days.members:
        return days
    for table in DETAIL_TABLES:
        load_detail(spark, tables_dir, wh, table, days, as_of_year)
    for table in MART_TABLES:
        build_mart(spark, tables_dir, wh, table, days)
    return days


def late_row_report(wh: Warehouse, days=None) -> DataFrame:
    """Rows per table and day after a merge."""
    return table_day_counts(wh, DETAIL_TABLES + MART_TABLES, days)
