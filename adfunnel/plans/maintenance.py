"""Warehouse maintenance jobs: bounded day files, a de-duplicated log, payload quarantine and
law checks over the written marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.operators import quality
from adfunnel.plans.layers import (
    ALL_TABLES, load_detail, load_detail_from, open_warehouse, run_backfill,
)
from adfunnel.schema import DAY, LOG_COLUMNS, LOG_SCHEMA
from adfunnel.sources.days import optional_range
from adfunnel.sources.inputs import read_session_log
from adfunnel.sources.warehouse import Warehouse

DEDUP_LOG = "ods_release_session_dedup"
QUARANTINE = "ods_release_session_quarantine"
QUARANTINE_SCHEMA = T.StructType(
    [f for f in LOG_SCHEMA.fields if f.name != DAY]
    + [T.StructField("reason", T.StringType()), T.StructField(DAY, T.StringType())])


def day_file_report(wh: Warehouse, table: str) -> DataFrame:
    """Data files and rows per day partition of a written table."""
    rows = wh.read(table).select(DAY, F.col("_metadata.file_path").alias("file"))
    return (rows.groupBy(DAY)
            .agg(F.count_distinct("file").cast("int").alias("files"), F.count(F.lit(1)).alias("rows")))


def balanced_day_files(spark: SparkSession, tables_dir: str, warehouse: str | Warehouse | None = None,
                       files_per_day: int = 4) -> DataFrame:
    """Write the exposure detail with at most `files_per_day` files per day; report files and rows."""
    wh = open_warehouse(spark, warehouse, "balanced-files")
    load_detail(spark, tables_dir, wh, "dw_exposure", None, files_per_day=files_per_day)
    return day_file_report(wh, "dw_exposure")


def dedup_session_log(spark: SparkSession, tables_dir: str,
                      warehouse: str | Warehouse | None = None) -> DataFrame:
    """Write one row per distinct log row, partitioned by day, and read it back."""
    wh = open_warehouse(spark, warehouse, "dedup-log")
    wh.write(quality.dedup_log(read_session_log(spark, tables_dir)), DEDUP_LOG, schema=LOG_SCHEMA)
    return wh.read(DEDUP_LOG).select(*LOG_COLUMNS)


def payload_quarantine(spark: SparkSession, tables_dir: str, warehouse: str | Warehouse | None = None,
                       begin: str | None = None, end: str | None = None,
                       as_of_year: int | None = None) -> DataFrame:
    """Divert stage 01/06 rows with unusable payloads to a quarantine table; load the rest.

    The customer and registration detail tables are loaded from the rows that pass.
    Returns the quarantine table as read back.
    """
    days = optional_range(begin, end)
    wh = open_warehouse(spark, warehouse, "quarantine")
    log = read_session_log(spark, tables_dir, days)
    wh.write(quality.payload_problems(log), QUARANTINE, days, schema=QUARANTINE_SCHEMA)
    usable = quality.payload_usable(log)
    for table in ("dw_customer", "dw_register"):
        load_detail_from(usable, wh, table, days, as_of_year)
    return wh.read(QUARANTINE, days).select(*LOG_COLUMNS, "reason")


CHECK_SCHEMA = T.StructType([T.StructField("check_name", T.StringType()),
                             T.StructField(DAY, T.StringType()),
                             T.StructField("ok", T.BooleanType())])

_GROUP = ["sources", "channels", "device_type"]


def _same_group(a: DataFrame, b: DataFrame) -> F.Column:
    cond = a[DAY] == b[DAY]
    for c in _GROUP:
        cond = cond & a[c].eqNullSafe(b[c])
    return cond


def _sum_check(name: str, sources: DataFrame, cube: DataFrame, measure: str) -> DataFrame:
    """Per day: the cube's measure summed per group equals the sources mart's measure."""
    cube_sums = cube.groupBy(*_GROUP, DAY).agg(F.sum(measure).alias("cube_total"))
    s = sources.select(*_GROUP, DAY, F.col(measure).alias("total")).alias("s")
    c = cube_sums.alias("c")
    joined = s.join(c, _same_group(s, c), "full_outer").select(
        F.coalesce(F.col(f"s.{DAY}"), F.col(f"c.{DAY}")).alias(DAY),
        F.coalesce(F.col("s.total") == F.col("c.cube_total"), F.lit(False)).alias("ok"))
    return joined.groupBy(DAY).agg(F.bool_and("ok").alias("ok")).select(F.lit(name).alias("check_name"), DAY, "ok")


def _row_check(name: str, df: DataFrame, cond: F.Column) -> DataFrame:
    return (df.groupBy(DAY).agg(F.bool_and(F.coalesce(cond, F.lit(False))).alias("ok"))
            .select(F.lit(name).alias("check_name"), DAY, "ok"))


def mart_checks(wh: Warehouse) -> DataFrame:
    """Evaluate the marts' laws per day: one (check_name, bdp_day, ok) row each."""
    cs, cc = wh.read("dm_customer_sources"), wh.read("dm_customer_cube")
    es, ec = wh.read("dm_exposure_sources"), wh.read("dm_exposure_cube")
    ru = wh.read("dm_register_users")
    counts = cs.select(DAY, "user_count", "total_count").unionByName(cc.select(DAY, "user_count", "total_count"))
    rates = es.select(DAY, "exposure_rates").unionByName(ec.select(DAY, "exposure_rates"))
    checks = [
        _row_check("customer_count_order", counts, F.col("user_count") <= F.col("total_count")),
        _sum_check("customer_cube_sum", cs, cc, "total_count"),
        _sum_check("exposure_cube_sum", es, ec, "exposure_count"),
        _row_check("exposure_rate_range", rates,
                   (F.col("exposure_rates") > 0) & (F.col("exposure_rates") <= 1)),
        _row_check("register_positive", ru, F.col("new_user_count") >= 1),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


class MartCheckFailed(RuntimeError):
    """Raised when a mart breaks one of its laws."""


def mart_invariant_check(spark: SparkSession, tables_dir: str, warehouse: str | Warehouse | None = None,
                         as_of_year: int | None = None) -> DataFrame:
    """Build every table for all days, check the marts' laws per day, and fail on any broken law.

    The result has five checks per day, so it is collected (a few hundred rows at most
    per year of days) to decide whether the run fails.
    """
    wh = open_warehouse(spark, warehouse, "mart-checks")
    run_backfill(spark, tables_dir, wh, None, as_of_year, ALL_TABLES)
    rows = mart_checks(wh).collect()
    broken = [(r.check_name, r[DAY]) for r in rows if not r.ok]
    if broken:
        raise MartCheckFailed(f"mart laws broken: {broken}")
    return spark.createDataFrame(rows, CHECK_SCHEMA)
