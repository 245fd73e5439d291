"""Data-quality reports over the raw log and the account table.

The log is dirty by design: re-sent rows, late rows, bad stage codes, malformed
payloads and identity cards, devices that change type, registrations naming unknown
accounts. These reports measure each problem per day so it can be watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.clock import utc_date
from adfunnel.functions.codes import is_valid_stage
from adfunnel.functions.identity import idcard_shape
from adfunnel.functions.payload import payload_columns, payload_is_object
from adfunnel.schema import DAY, LOG_COLUMNS, STAGE_CUSTOMER, STAGE_REGISTER



def stage_code_validation(log: DataFrame) -> DataFrame:
    """Rows per day and raw stage text whose code is missing or not one of '00'..'06'."""
    return (log.where(~is_valid_stage("release_status"))
            .groupBy(DAY, "release_status").agg(F.count(F.lit(1)).alias("rows")))


def duplicate_events(log: DataFrame) -> DataFrame:
    """Per day: rows, distinct rows (all nine columns, NULL equal to NULL) and surplus copies."""
    # A digest stands for the row, so that long payloads aren't shuffled. JSON writes NULL apart from ''.
    row = F.to_json(F.struct(*LOG_COLUMNS), {"ignoreNullFields": "false"})
    copies = log.select(DAY, F.sha2(row, 256).alias("row")).groupBy(DAY, "row").agg(F.count(F.lit(1)).alias("n"))
    per_day = copies.groupBy(DAY).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_day.select(DAY, "rows", "distinct_rows",
                          (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"))


def dedup_log(log: DataFrame) -> DataFrame:
    """Exactly one row per distinct log row (all nine columns compared).

    Few rows are copies, so they are dealt out before any is dropped: a task that reads the log holds none in memory.
    """
    return log.select(*LOG_COLUMNS).repartition(*LOG_COLUMNS).dropDuplicates()


def late_arrivals(log: DataFrame) -> DataFrame:
    """Rows per landing day and whole days of lag between the UTC date of `ct` and the landing day."""
    lag = F.datediff(F.to_date(F.col(DAY)), utc_date("ct")).cast("int")
    return (log.where(F.col("ct").isNotNull())
            .groupBy(DAY, lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows")))


def payload_problems(log: DataFrame) -> DataFrame:
    """Stage 01/06 rows whose payload is unusable, with reason 'missing' (NULL) or 'invalid'."""
    rows = log.where(F.col("release_status").isin(STAGE_CUSTOMER, STAGE_REGISTER))
    reason = (F.when(F.col("exts").isNull(), F.lit("missing"))
              .when(~payload_is_object("exts"), F.lit("invalid")))
    return rows.select(*LOG_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def payload_usable(log: DataFrame) -> DataFrame:
    """The log without the stage 01/06 rows that `payload_problems` diverts."""
    needs = F.col("release_status").isin(STAGE_CUSTOMER, STAGE_REGISTER)
    keep = ~F.coalesce(needs, F.lit(False)) | payload_is_object("exts")
    return log.where(keep)


def invalid_idcard_report(log: DataFrame) -> DataFrame:
    """Customer rows per day by identity-card shape: valid, missing or malformed."""
    rows = payload_columns(log.where(F.col("release_status") == STAGE_CUSTOMER).select("exts", DAY), ["idcard"])
    return rows.groupBy(DAY, idcard_shape("idcard").alias("shape")).agg(F.count(F.lit(1)).alias("rows"))


def device_type_conflicts(log: DataFrame) -> DataFrame:
    """Devices reporting two or more device types on one day, with the sorted types and row count.

    Rows are first counted per (day, device, type), so a hot device contributes one row
    per type to the final grouping rather than all of its rows.
    """
    per_type = (log.where(F.col("device_num").isNotNull() & F.col("device_type").isNotNull())
                .groupBy(DAY, "device_num", "device_type").agg(F.count(F.lit(1)).alias("n")))
    per_device = per_type.groupBy(DAY, "device_num").agg(
        F.array_sort(F.collect_list("device_type")).alias("types"), F.sum("n").alias("rows"))
    return per_device.where(F.size("types") >= 2).select(DAY, "device_num", "types", "rows")


def register_unmatched_accounts(register: DataFrame, users: DataFrame) -> DataFrame:
    """Registration rows whose account id is missing ('missing') or not in the account table ('unknown')."""
    cols = ["user_id", "release_session", "device_num", "sources", "channels", "ct", DAY]
    missing = register.where(F.col("user_id").isNull()).select(*cols, F.lit("missing").alias("reason"))
    accounts = users.where(F.col("user_id").isNotNull()).select("user_id")
    unknown = (register.where(F.col("user_id").isNotNull()).join(accounts, "user_id", "left_anti")
               .select(*cols, F.lit("unknown").alias("reason")))
    return missing.unionByName(unknown)


def users_clean(users: DataFrame) -> DataFrame:
    """One row per non-null account id: earliest known creation time and number of copies."""
    return (users.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("ctime").alias("ctime"), F.count(F.lit(1)).alias("copies")))


def accounts_without_registration(users: DataFrame, register: DataFrame) -> DataFrame:
    """Accounts no registration row names, with their earliest known creation time."""
    accounts = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("ctime").alias("ctime"))
    named = register.where(F.col("user_id").isNotNull()).select("user_id")
    return accounts.join(named, "user_id", "left_anti").select("user_id", "ctime")
