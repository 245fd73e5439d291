"""Approximate measures that trade exactness for small, fixed memory per group.

* reach: HyperLogLog++ (`approx_count_distinct`);
* frequency quantiles: Greenwald-Khanna summaries (`percentile_approx`);
* heavy hitters: `approx_top_k` summaries of a fixed number of devices per day;
* funnel volumes from a session sample chosen by a seeded hash of the session id.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.schema import DAY


def approx_daily_reach(customer: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct targeted devices per source, channel, device type and day."""
    return (customer.groupBy("sources", "channels", "device_type", DAY)
            .agg(F.approx_count_distinct("device_num", rsd).alias("approx_reach")))


def approx_frequency_quantiles(exposure: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact device count and approximate p50/p90/p99 of exposures per device."""
    per_device = (exposure.where(F.col("device_num").isNotNull())
                  .groupBy(DAY, "device_num").agg(F.count(F.lit(1)).alias("exposures")))
    q = F.percentile_approx("exposures", [0.5, 0.9, 0.99], accuracy)
    out = per_device.groupBy(DAY).agg(F.count(F.lit(1)).alias("devices"), q.alias("q"))
    return out.select(DAY, "devices", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))


def approx_top_devices(log: DataFrame, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Devices holding at least `share` of a day's rows with a device, found in one pass.

    Every day keeps a summary of `counters` frequent devices. Devices are reported from 0.75 x `share` on,
    so that none at `share` is missed for an estimate that is a little low; at most 1 / (0.5 x `share`)
    devices can hold half of `share`, so as many are asked for.
    """
    if 1.0 / (counters + 1) >= share / 4:
        raise ValueError("counters too few for the requested share")
    most = math.ceil(2 / share)
    days = log.where(F.col("device_num").isNotNull()).groupBy(DAY).agg(
        F.expr(f"approx_top_k(device_num, {most}, {counters})").alias("top"), F.count("*").alias("day_rows"))
    return (days.select(DAY, "day_rows", F.explode("top").alias("top"))
            .where(F.col("top.count") >= F.lit(0.75 * share) * F.col("day_rows"))
            .select(DAY, F.col("top.item").alias("device_num"), F.col("top.count").alias("est_rows")))


def session_in_sample(rate: float, seed: int) -> F.Column:
    """True for about `rate` of session ids, decided by a seeded hash of the id alone."""
    buckets = 1_000_000
    return F.pmod(F.xxhash64(F.lit(seed), F.col("release_session")), F.lit(buckets)) < F.lit(int(rate * buckets))


def sampled_funnel_estimate(log: DataFrame, sessions: int, sampled_sessions: int,
                            rate: float = 0.01, seed: int = 17) -> DataFrame:
    """Exact and sample-estimated rows per (day, source, raw stage), in one aggregation.

    `sessions` and `sampled_sessions` are the distinct non-null session ids in the log and
    in the sample; the estimate scales sampled rows by their ratio.
    """
    in_sample = F.col("release_session").isNotNull() & session_in_sample(rate, seed)
    counts = log.groupBy(DAY, "sources", "release_status").agg(
        F.count(F.lit(1)).alias("exact_rows"), F.count(F.when(in_sample, F.lit(1))).alias("sampled_rows"))
    scale = (sessions / sampled_sessions) if sampled_sessions else 0.0
    return counts.select(DAY, "sources", "release_status",
                         F.round(F.col("sampled_rows") * F.lit(scale)).cast("long").alias("est_rows"),
                         "exact_rows")


def sample_sizes(log: DataFrame, rate: float = 0.01, seed: int = 17) -> tuple[int, int]:
    """Distinct non-null session ids in the log and in the hash sample (one aggregation)."""
    sessions = log.where(F.col("release_session").isNotNull()).select("release_session").distinct()
    row = sessions.agg(F.count("*").alias("all"), F.count_if(session_in_sample(rate, seed)).alias("sampled")).first()
    return int(row["all"]), int(row["sampled"])
