"""Loading the detail layer and building the marts, for one day range in one Spark run.

Each job reads the raw log (and, for registrations, the accounts) from `tables_dir`,
writes its table into a warehouse by dynamic day-partition overwrite, and returns the
table as read back for the range. Marts are always built from the written detail
tables, as the two layers are separate tables. With no `begin`, every day in the log
is processed. Errors propagate: a failed day fails the run.

Ages are computed as of `as_of_year`, by default the year of each row's landing day.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators import detail, marts
from adfunnel.schema import DAY, DETAIL_SCHEMAS, MART_SCHEMAS
from adfunnel.sources.days import DayRange, optional_range, restrict
from adfunnel.sources.inputs import read_session_log, read_users
from adfunnel.sources.warehouse import Warehouse

DETAIL_TABLES = list(DETAIL_SCHEMAS)
MART_TABLES = list(MART_SCHEMAS)
ALL_TABLES = DETAIL_TABLES + MART_TABLES

# The detail tables each mart reads.
MART_INPUTS = {
    "dm_customer_sources": ["dw_customer"],
    "dm_customer_cube": ["dw_customer"],
    "dm_exposure_sources": ["dw_exposure", "dw_customer"],
    "dm_exposure_cube": ["dw_exposure", "dw_customer"],
    "dm_click_cube": ["dw_click", "dw_customer"],
    "dm_register_users": ["dw_register"],
}


def open_warehouse(spark: SparkSession, warehouse: str | Warehouse | None, label: str) -> Warehouse:
    if isinstance(warehouse, Warehouse):
        return warehouse
    if warehouse is None:
        return Warehouse.fresh(spark, label)
    return Warehouse(spark, warehouse)


def detail_rows(spark: SparkSession, tables_dir: str, table: str, days: DayRange | None,
                as_of_year: int | None = None) -> DataFrame:
    """The rows a detail table holds for `days`, computed from the raw log."""
    return detail_rows_of(read_session_log(spark, tables_dir, days), table, as_of_year)


def detail_rows_of(log: DataFrame, table: str, as_of_year: int | None = None) -> DataFrame:
    """The rows of a detail table computed from a given log DataFrame."""
    if table == "dw_customer":
        return detail.dw_customer(log, as_of_year)
    if table == "dw_exposure":
        return detail.dw_exposure(log)
    if table == "dw_click":
        return detail.dw_click(log)
    if table == "dw_register":
        return detail.dw_register(log)
    raise ValueError(f"unknown detail table {table}")


def mart_rows(spark: SparkSession, tables_dir: str, wh: Warehouse, table: str,
              days: DayRange | None) -> DataFrame:
    """The rows a mart holds for `days`, computed from the written detail tables."""
    if table == "dm_customer_sources":
        return marts.customer_sources(wh.read("dw_customer", days))
    profile = detail.customer_profile(wh.read("dw_customer", days))
    if table == "dm_customer_cube":
        return marts.customer_cube(profile)
    if table == "dm_exposure_sources":
        return marts.exposure_sources(wh.read("dw_exposure", days), profile)
    if table == "dm_exposure_cube":
        return marts.exposure_cube(wh.read("dw_exposure", days), profile)
    if table == "dm_click_cube":
        return marts.click_cube(wh.read("dw_click", days), profile)
    if table == "dm_register_users":
        return marts.register_users(wh.read("dw_register", days), read_users(spark, tables_dir))
    raise ValueError(f"unknown mart {table}")


def load_detail(spark: SparkSession, tables_dir: str, wh: Warehouse, table: str,
                days: DayRange | None, as_of_year: int | None = None, *,
                files_per_day: int | None = None, clear_empty_days: bool = False) -> None:
    """Write one detail table for `days` from the log in `tables_dir`."""
    load_detail_from(read_session_log(spark, tables_dir, days), wh, table, days, as_of_year,
                     files_per_day=files_per_day, clear_empty_days=clear_empty_days)


def load_detail_from(log: DataFrame, wh: Warehouse, table: str, days: DayRange | None,
                     as_of_year: int | None = None, *, files_per_day: int | None = None,
                     clear_empty_days: bool = False) -> None:
    """Write one detail table for `days` from a log DataFrame (for example a re-landed log)."""
    wh.write(detail_rows_of(log, table, as_of_year), table, days,
             files_per_day=files_per_day, clear_empty_days=clear_empty_days, rebalance=False)


def build_mart(spark: SparkSession, tables_dir: str, wh: Warehouse, table: str,
               days: DayRange | None) -> None:
    wh.write(mart_rows(spark, tables_dir, wh, table, days), table, days)


def _detail_job(table: str) -> Callable[..., DataFrame]:
    def job(spark: SparkSession, tables_dir: str, warehouse: str | Warehouse | None = None,
            begin: str | None = None, end: str | None = None, as_of_year: int | None = None) -> DataFrame:
        days = optional_range(begin, end)
        wh = open_warehouse(spark, warehouse, table)
        load_detail(spark, tables_dir, wh, table, days, as_of_year)
        return wh.read(table, days)
    return job


def run_concurrently(fn: Callable[[str], object], items: Sequence[str]) -> None:
    """Run `fn` for each item in its own thread (each starts its own Spark jobs); re-raise the first error.

    Worker threads inherit the caller's Spark job group and local properties, so
    cancelling the caller's job group stops them too.
    """
    if not items:
        return
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [pool.submit(inheritable_thread_target(fn), item) for item in items]
        errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def _mart_job(table: str) -> Callable[..., DataFrame]:
    def job(spark: SparkSession, tables_dir: str, warehouse: str | Warehouse | None = None,
            begin: str | None = None, end: str | None = None, as_of_year: int | None = None) -> DataFrame:
        days = optional_range(begin, end)
        wh = open_warehouse(spark, warehouse, table)
        run_concurrently(lambda source: load_detail(spark, tables_dir, wh, source, days, as_of_year),
                         MART_INPUTS[table])
        build_mart(spark, tables_dir, wh, table, days)
        return wh.read(table, days)
    return job


def _named(fn: Callable[..., DataFrame], name: str, doc: str) -> Callable[..., DataFrame]:
    fn.__name__ = fn.__qualname__ = name
    fn.__doc__ = doc
    return fn


dw_customer_load = _named(_detail_job("dw_customer"), "dw_customer_load",
    "Load target-customer detail (stage 01, payload flattened, age and gender) for a day range.")
dw_exposure_load = _named(_detail_job("dw_exposure"), "dw_exposure_load",
    "Load exposure detail (stage 03 without payload) for a day range.")
dw_click_load = _named(_detail_job("dw_click"), "dw_click_load",
    "Load click detail (stage 04 without payload) into the click table for a day range.")
dw_register_load = _named(_detail_job("dw_register"), "dw_register_load",
    "Load registration detail (stage 06 led by the payload's account id) for a day range.")
dm_customer_sources = _named(_mart_job("dm_customer_sources"), "dm_customer_sources",
    "Build the daily targeted-reach mart by source, channel and device type.")
dm_customer_cube = _named(_mart_job("dm_customer_cube"), "dm_customer_cube",
    "Build the daily targeted-reach mart at source, channel, device type, age band, gender, area grain.")
dm_exposure_sources = _named(_mart_job("dm_exposure_sources"), "dm_exposure_sources",
    "Build the daily exposure-pair mart by source, channel and device type.")
dm_exposure_cube = _named(_mart_job("dm_exposure_cube"), "dm_exposure_cube",
    "Build the daily exposure-pair mart by the customer row's age band, gender and area.")
dm_click_cube = _named(_mart_job("dm_click_cube"), "dm_click_cube",
    "Build the daily click mart credited to targeted ads, by source, channel, age band and ad.")
dm_register_users = _named(_mart_job("dm_register_users"), "dm_register_users",
    "Build the daily new-account mart by platform, source and channel.")


def table_day_counts(wh: Warehouse, tables: Sequence[str], days: DayRange | None) -> DataFrame:
    """One row per (table_name, bdp_day) holding rows, with row_count."""
    parts = [wh.read(t, days).groupBy(DAY).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), DAY, "row_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _run_key(run_id: str, days: DayRange | None, as_of_year: int | None) -> str:
    span = "all" if days is None else f"{days.begin}..{days.end}"
    return f"backfill|{run_id}|{span}|as_of={as_of_year}"


def run_backfill(spark: SparkSession, tables_dir: str, wh: Warehouse, days: DayRange | None,
                 as_of_year: int | None = None, tables: Sequence[str] = ALL_TABLES,
                 after_table: Callable[[str], None] | None = None, log: DataFrame | None = None,
                 run_id: str | None = None) -> None:
    """Write the detail tables, then the marts, recording each finished table in the ledger.

    `log`, when given, replaces the log in `tables_dir` as the source of the detail tables.
    Without `run_id` everything is rebuilt from the input as it is now. A run that names the
    `run_id` of a stopped run resumes it: tables that it finished are skipped, so the input must
    not have changed since. Once every table is done, the id starts afresh.
    """
    key = _run_key(run_id or uuid.uuid4().hex, days, as_of_year)
    done = _open_steps(wh, key)

    def build(table: str) -> str:
        if table in DETAIL_SCHEMAS and log is not None:
            load_detail_from(restrict(log, days), wh, table, days, as_of_year)
        elif table in DETAIL_SCHEMAS:
            load_detail(spark, tables_dir, wh, table, days, as_of_year)
        else:
            build_mart(spark, tables_dir, wh, table, days)
        wh.mark_done(f"{key}|{table}")
        if after_table is not None:
            after_table(table)
        return table

    # The detail tables are independent of each other, and so are the marts: each layer's
    # tables are written by concurrent Spark jobs, and the marts start once every detail
    # table is committed.
    for layer in (DETAIL_TABLES, MART_TABLES):
        run_concurrently(build, [t for t in layer if t in tables and t not in done])
    wh.mark_done(f"{key}|complete")


def _open_steps(wh: Warehouse, key: str) -> set[str]:
    rows = wh.ledger_rows()
    open_steps: set[str] = set()
    for step, _at in sorted(rows, key=lambda r: r[1]):
        if not step.startswith(key + "|"):
            continue
        name = step[len(key) + 1:]
        if name == "complete":
            open_steps = set()
        else:
            open_steps.add(name)
    return open_steps


def backfill_range(spark: SparkSession, tables_dir: str, warehouse: str | Warehouse | None = None,
                   begin: str | None = None, end: str | None = None,
                   as_of_year: int | None = None) -> DataFrame:
    """Rebuild all four detail tables and six marts for a day range; report rows per table and day."""
    days = optional_range(begin, end)
    wh = open_warehouse(spark, warehouse, "backfill")
    run_backfill(spark, tables_dir, wh, days, as_of_year)
    return table_day_counts(wh, ALL_TABLES, days)
