"""Streaming jobs over a landing folder of raw log files.

Every job keeps its progress (and any aggregation or de-duplication state) in its
checkpoint folder, so a stopped query restarted on the same checkpoint continues where
it stopped without losing or repeating rows. Appending jobs use the file sink, whose
commit log makes each batch's files visible exactly once; counting jobs write their complete
result as a new version with each batch (see `versions`), so that readers always find a whole one.

For large de-duplication or window state, configure the RocksDB state store
(`spark.sql.streaming.stateStore.providerClassName`) on the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adfunnel.functions.clock import hour_start_ms
from adfunnel.operators import detail
from adfunnel.schema import (
    DAY, DM_REGISTER_USERS_SCHEMA, DW_CUSTOMER_SCHEMA, DW_STAGE_SCHEMA, LOG_COLUMNS, LOG_SCHEMA, STAGE_EXPOSURE,
)
from adfunnel.sources.warehouse import COMPRESSION
from adfunnel.streaming.versions import write_version

# Results of the counting jobs, for `versions.read_latest`.
STAGE_COUNTS = f"{DAY} string, release_status string, rows long"
HOURLY_EXPOSURES = "window_start long, sources string, exposures long"
REGISTER_USERS = DM_REGISTER_USERS_SCHEMA


def read_log_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw log as a stream of Parquet files arriving in `source_dir` (declared schema)."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_until_caught_up(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many batches as the source limits allow, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def _append_files(df: DataFrame, out_dir: str, checkpoint_dir: str, partition: bool = True) -> DataStreamWriter:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("compression", COMPRESSION))
    if partition:
        writer = writer.partitionBy(DAY)
    return writer.option("path", out_dir)


def _complete_table(df: DataFrame, out_dir: str, checkpoint_dir: str) -> DataStreamWriter:
    return (df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda batch, number: write_version(batch, out_dir, number)))


# ------------------------------------------------------------------ appends
def exposure_detail_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None) -> DataStreamWriter:
    """Append each batch's stage-03 rows to the day-partitioned exposure detail."""
    return _append_files(detail.dw_exposure(read_log_stream(spark, source_dir, files_per_batch)),
                         out_dir, checkpoint_dir)


def customer_detail_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None, as_of_year: int | None = None) -> DataStreamWriter:
    """Append each batch's target-customer detail rows (payload flattened, age, gender)."""
    rows = detail.dw_customer(read_log_stream(spark, source_dir, files_per_batch), as_of_year)
    return _append_files(rows, out_dir, checkpoint_dir)


def dedup_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 files_per_batch: int | None = None) -> DataStreamWriter:
    """Emit each distinct log row once over the whole input, however late its copies arrive.

    The state keeps a SHA-256 digest of each row's canonical JSON rather than the row,
    so long payloads do not inflate it; a digest collision is practically impossible.
    """
    log = read_log_stream(spark, source_dir, files_per_batch)
    # As 32 bytes, half of its hexadecimal text; digests hardly compress in shuffles and state.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in LOG_COLUMNS])), 256))
    rows = log.withColumn("row_digest", digest).dropDuplicates(["row_digest"]).drop("row_digest")
    return _append_files(rows, out_dir, checkpoint_dir)


def hourly_watermarked_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                              delay: str = "2 hours", files_per_batch: int | None = None) -> DataStreamWriter:
    """Hourly exposures per source, each window written once the event-time watermark passes it.

    Rows arriving after their window was finalised are dropped, which keeps state bounded.
    """
    rows = (read_log_stream(spark, source_dir, files_per_batch)
            .where((F.col("release_status") == STAGE_EXPOSURE) & F.col("ct").isNotNull())
            .withColumn("event_time", F.timestamp_millis("ct"))
            .withWatermark("event_time", delay))
    counts = (rows.groupBy(F.window("event_time", "1 hour"), "sources")
              .agg(F.count(F.lit(1)).alias("exposures"))
              .select((F.unix_millis(F.col("window.start"))).alias("window_start"), "sources", "exposures"))
    return _append_files(counts, out_dir, checkpoint_dir, partition=False)


# ------------------------------------------------------------------ counters
def stage_counts_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None) -> DataStreamWriter:
    """Running row counts per landing day and raw stage text."""
    counts = (read_log_stream(spark, source_dir, files_per_batch)
              .groupBy(DAY, "release_status").agg(F.count(F.lit(1)).alias("rows")))
    return _complete_table(counts, out_dir, checkpoint_dir)


def hourly_exposures_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                            files_per_batch: int | None = None) -> DataStreamWriter:
    """Hourly exposures per source by event time, no row dropped as late."""
    counts = (read_log_stream(spark, source_dir, files_per_batch)
              .where((F.col("release_status") == STAGE_EXPOSURE) & F.col("ct").isNotNull())
              .groupBy(hour_start_ms("ct").alias("window_start"), "sources")
              .agg(F.count(F.lit(1)).alias("exposures")))
    return _complete_table(counts, out_dir, checkpoint_dir)


def register_users_stream(spark: SparkSession, source_dir: str, users: DataFrame, out_dir: str,
                          checkpoint_dir: str, files_per_batch: int | None = None) -> DataStreamWriter:
    """Daily new-account mart kept current from streamed registrations and the static accounts.

    Each (platform, source, channel, day, account) is kept once in de-duplication state,
    then counted, which gives distinct matched accounts per group.
    """
    register = detail.dw_register(read_log_stream(spark, source_dir, files_per_batch))
    accounts = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    matched = (register.where(F.col("user_id").isNotNull()).join(accounts, "user_id", "inner")
               .select(F.col("device_type").alias("platform"), "sources", "channels", DAY, "user_id")
               .dropDuplicates(["platform", "sources", "channels", DAY, "user_id"]))
    counts = (matched.groupBy("platform", "sources", "channels", DAY)
              .agg(F.count(F.lit(1)).alias("new_user_count"))
              .select("platform", "sources", "channels", "new_user_count", DAY))
    return _complete_table(counts, out_dir, checkpoint_dir)


# ------------------------------------------------------------------ readers
def read_appended(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """Read a file-sink table: only files of committed batches are listed."""
    return spark.read.schema(schema).parquet(out_dir)


EXPOSURE_SCHEMA = DW_STAGE_SCHEMA
CUSTOMER_SCHEMA = DW_CUSTOMER_SCHEMA
