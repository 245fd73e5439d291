"""Registrations credited to placements by how many would be lost without them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.operators.exposure_context import one_device
from adfunnel.schema import STAGE_CLICK, STAGE_EXPOSURE, STAGE_REGISTER

_CREDIT = "sources string, channels string, removal_effect double, credit double"


def placement_steps(log: DataFrame) -> DataFrame:
    """Steps of all device paths, counted: `source, target, steps`. Both are a placement (`sources, channels`), or NULL:
    a path starts from NULL, and ends in NULL with `registered` true or false.

    A device's exposures and clicks in order of time form paths, which registrations end. Paths without any are left
    out, and so are ids that stand for many people. Re-sent rows count once.
    """
    kept = log.where(F.col("release_status").isin(STAGE_EXPOSURE, STAGE_CLICK, STAGE_REGISTER) & F.col("ct").isNotNull()
                     & one_device(F.col("device_num")))
    rows = kept.select("device_num", "ct", "release_status", "sources", "channels",
                       F.sha2(F.to_json(F.struct(*log.columns)), 256).alias("event")).dropDuplicates(["device_num", "event"])
    order = Window.partitionBy("device_num").orderBy("ct", "release_status", "sources", "channels")
    place, touch = F.struct("sources", "channels"), F.col("release_status") != STAGE_REGISTER
    rows = rows.select(place.alias("place"), touch.alias("touch"), F.lag(F.when(touch, place)).over(order).alias("before"),
                       F.lead(F.lit(1)).over(order).isNull().alias("last"))
    into = rows.where("touch or before is not null").select(
        F.col("before").alias("source"), F.when(F.col("touch"), F.col("place")).alias("target"), (~F.col("touch")).alias("registered"))
    out = rows.where("touch and last").select(F.col("place").alias("source"), F.lit(None).alias("target"), F.lit(False).alias("registered"))
    return into.unionByName(out).groupBy("source", "target", "registered").agg(F.count(F.lit(1)).alias("steps"))


def placement_removal_credit(log: DataFrame) -> DataFrame:
    """For each placement `removal_effect`, the share of registrations that would be lost if every step into it ended
    the path, and its `credit`, the registered paths shared out by that effect.

    Steps follow one another with the shares observed over all paths. Only their counts, one for each pair of
    placements, come to the driver. Without a registered path there are no rows.
    """
    steps = placement_steps(log).collect()
    places = sorted({tuple(p) for s in steps for p in (s.source, s.target) if p is not None}, key=repr)
    number = {None: 0, **{p: i + 1 for i, p in enumerate(places)}}
    moves, wins = np.zeros((len(number), len(number))), np.zeros(len(number))
    lost, registered = np.zeros(len(number)), 0
    for s in steps:
        source = number[s.source and tuple(s.source)]
        if s.target is not None:
            moves[source, number[tuple(s.target)]] += s.steps
        elif s.registered:
            wins[source] += s.steps
            registered += s.steps
        else:
            lost[source] += s.steps
    spark = log.sparkSession
    if not registered:
        return spark.createDataFrame([], _CREDIT)
    total = moves.sum(1) + wins + lost
    visits = np.linalg.inv(np.eye(len(total)) - moves / total[:, None])  # expected visits of each place from each other
    success = visits @ (wins / total)
    reached = visits[0] / np.diag(visits)
    effect = (reached * success / success[0])[1:]
    return spark.createDataFrame([(*p, float(e), float(registered * e / effect.sum())) for p, e in zip(places, effect)], _CREDIT)
