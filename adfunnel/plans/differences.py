"""Comparing two builds of the marts, to see what a rerun changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.schema import DAY, MART_SCHEMAS
from adfunnel.sources.warehouse import Warehouse

_GROUP = {DAY: "string", "sources": "string", "channels": "string", "device_type": "string", "age_range": "string",
          "gender": "int", "area_code": "string", "aid": "string"}


def _measures(wh: Warehouse, mart: str) -> DataFrame:
    """A mart with one row for each group and measure. `platform` is the device type of registrations."""
    rows = wh.read(mart).withColumnRenamed("platform", "device_type")
    names = [c for c in rows.columns if c not in _GROUP]
    measures = F.explode(F.array(*(
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in names)))
    group = [(F.col(c) if c in rows.columns else F.lit(None).cast(kind)).alias(c) for c, kind in _GROUP.items()]
    return rows.select(F.lit(mart).alias("mart"), *group, measures.alias("m")).select("mart", *_GROUP, "m.*")


def _changed_days(old: Warehouse, new: Warehouse, mart: str) -> DataFrame:
    """Days whose rows differ between two builds of a mart, told by sums of row hashes: a row for each day at most."""
    row = F.to_json(F.struct(*MART_SCHEMAS[mart].fieldNames()), {"ignoreNullFields": "false"})
    hashes = [F.xxhash64("row"), F.xxhash64("row", F.lit(1))]
    sides = reduce(DataFrame.unionByName, (
        wh.read(mart).select(DAY, row.alias("row")).select(DAY, *(
            (sign * h.cast("decimal(20,0)")).alias(f"h{i}") for i, h in enumerate(hashes)), F.lit(sign).alias("rows"))
        for sign, wh in ((1, new), (-1, old))))
    sums = sides.groupBy(DAY).agg(*(F.sum(c).alias(c) for c in ("h0", "h1", "rows")))
    return sums.where("h0 != 0 or h1 != 0 or rows != 0").select(F.lit(mart).alias("mart"), DAY)


def mart_day_diff(old: Warehouse, new: Warehouse) -> DataFrame:
    """Every group and measure of the six marts whose value differs between two builds.

    A build that lacks a group has NULL there, which differs from any value. NULL keys match each other.
    Groups are compared on the days that changed; the others are only summed up.
    """
    changed = reduce(DataFrame.unionByName, (_changed_days(old, new, mart) for mart in MART_SCHEMAS))
    both = reduce(DataFrame.unionByName, (
        _measures(wh, mart).withColumn("build", F.lit(build))
        for build, wh in (("old", old), ("new", new)) for mart in MART_SCHEMAS))
    values = [F.max(F.when(F.col("build") == b, F.col("value"))).alias(f"{b}_value") for b in ("old", "new")]
    return (both.join(F.broadcast(changed), ["mart", DAY], "left_semi").groupBy("mart", *_GROUP, "measure").agg(*values)
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
