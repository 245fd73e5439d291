"""Exposures labelled with their session's next click, as both stream in.

A click may arrive long before or after its exposure. One stream appends the exposures; another joins exposure times
with click times of the same session and appends the matches. The label is put together on reading: a session's
exposures of one time share it, however often they or their click are repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from adfunnel.operators import detail
from adfunnel.schema import DAY, DW_STAGE_SCHEMA
from adfunnel.streaming.jobs import exposure_detail_stream, read_appended, read_log_stream

#: A click belongs to an exposure for so long after it.
CLICK_WINDOW_MS = 30 * 60 * 1000
_MATCHES = "release_session string, ct long, click_ct long"


def labelled_exposure_streams(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None,
                              delay: str | None = None) -> list[DataStreamWriter]:
    """The two streams that keep the tables below `root`, each with a checkpoint of its own there.

    Without `delay` every click finds its exposure however late either arrives, and all times stay in state. With
    one, such as "3 days", state is dropped once event time has moved on by that much, and later rows find no match.
    """
    def times(rows: DataFrame, name: str) -> DataFrame:
        """Distinct times of each session, as numbers and as the event times that bound the state."""
        event = f"{name}_time"
        known = rows.where(F.col("release_session").isNotNull() & F.col("ct").isNotNull()).select(
            F.col("release_session").alias(f"{name}_session"), F.col("ct").alias(f"{name}_ct"), F.timestamp_millis("ct").alias(event))
        if delay is None:
            return known.dropDuplicates([f"{name}_session", f"{name}_ct"])
        return known.withWatermark(event, delay).dropDuplicates([f"{name}_session", f"{name}_ct", event])

    exposures = times(detail.dw_exposure(read_log_stream(spark, source_dir, files_per_batch)), "exposure")
    clicks = times(detail.dw_click(read_log_stream(spark, source_dir, files_per_batch)), "click")
    until = F.col("exposure_time") + F.expr(f"interval {CLICK_WINDOW_MS} milliseconds")
    matches = exposures.join(clicks, (F.col("exposure_session") == F.col("click_session"))
                             & (F.col("click_time") >= F.col("exposure_time")) & (F.col("click_time") <= until))
    matches = matches.select(F.col("exposure_session").alias("release_session"), F.col("exposure_ct").alias("ct"), "click_ct")
    return [exposure_detail_stream(spark, source_dir, f"{root}/exposures", f"{root}/exposures-progress", files_per_batch),
            matches.writeStream.format("parquet").outputMode("append").option("path", f"{root}/matches")
                   .option("checkpointLocation", f"{root}/matches-progress")]


def read_labelled_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Every exposure so far, repeats kept, with `clicked` and `click_ct`, the first click of its session from its own
    time to half an hour later."""
    exposures = read_appended(spark, f"{root}/exposures", DW_STAGE_SCHEMA)
    clicks = read_appended(spark, f"{root}/matches", _MATCHES).groupBy("release_session", "ct").agg(F.min("click_ct").alias("click_ct"))
    return exposures.join(clicks, ["release_session", "ct"], "left").select(
        "release_session", "device_num", "device_type", "sources", "channels", "ct", DAY,
        F.col("click_ct").isNotNull().alias("clicked"), "click_ct")
