"""Approximate and graph jobs: sketches of reach, frequency and heavy hitters, a session-sample
estimate of funnel volumes, and connected identity groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import detail, identity_graph, reach_sketches, sketches
from adfunnel.plans.layers import open_warehouse
from adfunnel.schema import STAGE_CUSTOMER
from adfunnel.sources.days import DayRange
from adfunnel.sources.inputs import read_session_log
from adfunnel.sources.warehouse import Warehouse, shared_scratch_dir


def approx_daily_reach(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of daily targeted reach per source, channel and device type."""
    return sketches.approx_daily_reach(detail.stage_rows(read_session_log(spark, tables_dir), "01"), rsd)


def approx_frequency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily p50/p90/p99 of exposures per device."""
    return sketches.approx_frequency_quantiles(detail.dw_exposure(read_session_log(spark, tables_dir)))


def approx_top_devices(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Devices holding at least `share` of a day's rows, from one pass of bounded summaries."""
    return sketches.approx_top_devices(read_session_log(spark, tables_dir), share)


def sampled_funnel_estimate(spark: SparkSession, tables_dir: str, rate: float = 0.01,
                            seed: int = 17) -> DataFrame:
    """Daily rows per source and stage estimated from a 1% session sample, beside the exact rows."""
    log = read_session_log(spark, tables_dir)
    sessions, sampled = sketches.sample_sizes(log, rate, seed)
    return sketches.sampled_funnel_estimate(log, sessions, sampled, rate, seed)


def identity_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of devices, identity cards and account ids that share log rows."""
    shared_scratch_dir(spark)  # makes sure checkpoints have a folder
    edges = identity_graph.identity_edges(read_session_log(spark, tables_dir))
    return identity_graph.connected_components(edges)


REACH_SUMMARIES = "reach_summaries"


def reach_overlap_ranges(spark: SparkSession, tables_dir: str, begin: str, end: str, range_days: int = 7,
                         warehouse: str | Warehouse | None = None) -> DataFrame:
    """Store a small reach summary for each day and source of `[begin, end)`, and answer from the stored ones alone how many
    devices any two sources reached or shared in every range of `range_days` days within it."""
    days = DayRange.of(begin, end)
    wh = open_warehouse(spark, warehouse, "reach-summaries")
    log = read_session_log(spark, tables_dir, days)
    wh.write(reach_sketches.daily_summaries(detail.stage_rows(log, STAGE_CUSTOMER)), REACH_SUMMARIES, days, schema=reach_sketches.SUMMARY_SCHEMA)
    edges = [*days.days(), days.end]
    ranges = spark.createDataFrame(list(zip(edges, edges[range_days:])), "begin_day string, end_day string")
    return reach_sketches.range_overlaps(wh.read(REACH_SUMMARIES, days, reach_sketches.SUMMARY_SCHEMA), ranges)
