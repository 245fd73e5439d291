"""Erasing people from the warehouse: from the log, the detail tables and the marts.

An account that asks to be forgotten is found by the registrations that name it. With them go all log rows of the
same delivery sessions, on any day and of any stage; other sessions of the same device stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.payload import payload_columns
from adfunnel.operators import detail
from adfunnel.plans.layers import DETAIL_TABLES, MART_TABLES, mart_rows, run_concurrently, table_day_counts
from adfunnel.schema import DAY, LOG_SCHEMA, REGISTER_PAYLOAD_KEY, STAGE_REGISTER
from adfunnel.sources.days import DaySet
from adfunnel.sources.inputs import SESSION_LOG, Database
from adfunnel.sources.warehouse import Warehouse

_COUNTS = f"table_name string, {DAY} string, rows_before long"


def _account(user_id: Column | str) -> Column:
    """Account ids compare without regard to case and to spaces around them."""
    return F.lower(F.trim(user_id))


#: A list of so many sessions or accounts goes to every task, some 100 MB; the rows are shuffled to join a longer one.
SENT_WHOLE = 1_000_000


def _sendable(keys: DataFrame) -> tuple[DataFrame, bool]:
    """A stored list of keys, and whether it is sent whole to every task, so that the rows stay where they are."""
    small = keys.count() <= SENT_WHOLE
    return (F.broadcast(keys) if small else keys), small


def _without(rows: DataFrame, sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows with a flag `erased`. Registrations without a session go by the account they name (`user_id`)."""
    marked = rows.join(sessions, "release_session", "left")
    erased = F.col("by_session").isNotNull()
    if "user_id" in rows.columns:
        marked = (marked.withColumn("account", F.when(F.col("release_session").isNull(), _account("user_id")))
                  .join(accounts, "account", "left"))
        erased = erased | F.col("by_account").isNotNull()
    return marked.withColumn("erased", erased)


def _erase_rows(wh: Warehouse, table: str, rows: DataFrame, rebalance: bool) -> set[str]:
    """Rewrite the days of a table that hold erased rows; returns these days."""
    per_day = rows.groupBy(DAY).agg(F.count_if("erased").alias("gone"), F.count_if(~F.col("erased")).alias("left")).where("gone > 0").collect()
    touched = DaySet.of(r[DAY] for r in per_day)
    if per_day:
        wh.write(rows.where(~F.col("erased")), table, touched, schema=LOG_SCHEMA if table == SESSION_LOG else None,
                 rebalance=rebalance)
        wh.clear_days(table, [r[DAY] for r in per_day if not r["left"]])
    return set(touched.members)


def erase_accounts(spark: SparkSession, tables: str | Database, wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase the accounts in `requests` (`user_id`) from the log and the ten tables of a warehouse, whose log is its
    table `ods_release_session`; the accounts table is read from `tables`. Afterwards all are as if the erased rows had
    never been logged. Days that hold none of them are not rewritten, and days left without rows are cleared.

    Returns the rows of each table and day before and after. The log comes last: an erasure that stops half-way
    still finds everything there when it is run again. A second erasure changes nothing.
    """
    wh_log = lambda: wh.read(SESSION_LOG, schema=LOG_SCHEMA)
    # A few rows for each day, counted now because the tables change below.
    before = spark.createDataFrame(_all_counts(wh, wh_log()).collect(), _COUNTS)
    accounts = requests.select(_account("user_id").alias("account")).where("account is not null").distinct().checkpoint()
    named = (detail.dw_register(wh_log()).where(F.col("release_session").isNotNull())
             .withColumn("account", _account("user_id")).join(accounts, "account", "left_semi")
             .select("release_session").distinct().checkpoint())
    sessions, few_sessions = _sendable(named.withColumn("by_session", F.lit(True)))
    accounts, few_accounts = _sendable(accounts.withColumn("by_account", F.lit(True)))
    shuffled = not (few_sessions and few_accounts)

    touched: dict[str, set[str]] = {}
    run_concurrently(lambda t: touched.update({t: _erase_rows(wh, t, _without(wh.read(t), sessions, accounts), shuffled)}), DETAIL_TABLES)
    days = DaySet.of(set().union(*touched.values()))
    if days.members:
        run_concurrently(lambda t: wh.write(mart_rows(spark, tables, wh, t, days), t, days, clear_empty_days=True), MART_TABLES)
    account_payload = F.when((F.col("release_status") == STAGE_REGISTER) & F.col("release_session").isNull(), F.col("exts"))
    log = payload_columns(wh_log().withColumn("registration", account_payload), [REGISTER_PAYLOAD_KEY], "registration", {REGISTER_PAYLOAD_KEY: "user_id"})
    _erase_rows(wh, SESSION_LOG, _without(log, sessions, accounts), shuffled)

    return before.join(_all_counts(wh, wh_log()).withColumnRenamed("row_count", "rows_after"), ["table_name", DAY], "left").fillna(0, ["rows_after"])


def _all_counts(wh: Warehouse, log: DataFrame) -> DataFrame:
    logged = log.groupBy(DAY).agg(F.count(F.lit(1)).alias("row_count"))
    return table_day_counts(wh, [*DETAIL_TABLES, *MART_TABLES], None).unionByName(
        logged.select(F.lit(SESSION_LOG).alias("table_name"), DAY, "row_count"))
