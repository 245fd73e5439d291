"""Reach of any day range from small daily summaries.

A summary is a HyperLogLog sketch of the devices that a source reached on one day, at most some 16 KB however many there
are. Summaries merge, so unions over days and sources need no log; what two sources share follows from their sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.schema import DAY

#: 2 ** 14 registers: a standard error of about 0.8 %.
_LOG_REGISTERS = 14
SUMMARY_SCHEMA = T.StructType([T.StructField("sources", T.StringType()), T.StructField("devices", T.BinaryType()), T.StructField(DAY, T.StringType())])


def daily_summaries(customer: DataFrame) -> DataFrame:
    """One summary for each day and source of target-customer rows that name both source and device."""
    return customer.dropna(subset=["sources", "device_num"]).groupBy("sources", DAY).agg(
        F.hll_sketch_agg("device_num", _LOG_REGISTERS).alias("devices")).select("sources", "devices", DAY)


def range_overlaps(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each of the `ranges` (`begin_day, end_day`, end excluded) and each pair of sources with rows in it, the
    estimated devices that either reached, and that both did: `begin_day, source_a, source_b, reach_either, reach_both`.
    Each source also pairs with itself. Ranges differ in their first day."""
    first, last = F.to_date("begin_day"), F.date_sub(F.to_date("end_day"), 1)
    days = ranges.select("begin_day", F.explode(F.sequence(first, last)).alias("day")).select(
        "begin_day", F.date_format("day", "yyyy-MM-dd").alias(DAY))
    merged = summaries.join(days, DAY).groupBy("begin_day", "sources").agg(F.hll_union_agg("devices").alias("devices"))
    a = merged.select("begin_day", F.col("sources").alias("source_a"), F.col("devices").alias("a"))
    b = merged.select("begin_day", F.col("sources").alias("source_b"), F.col("devices").alias("b"))
    size = F.hll_sketch_estimate
    pairs = a.join(b, "begin_day").where("source_a <= source_b").select(
        "begin_day", "source_a", "source_b", size("a").alias("a"), size("b").alias("b"), size(F.hll_union("a", "b")).alias("either"))
    both = F.least(F.greatest(F.col("a") + F.col("b") - F.col("either"), F.lit(0)), "a", "b")
    same = F.col("source_a") == F.col("source_b")
    return pairs.select("begin_day", "source_a", "source_b", F.when(same, F.col("a")).otherwise(F.col("either")).alias("reach_either"),
                        F.when(same, F.col("a")).otherwise(both).alias("reach_both"))
