"""Order of placements in which each next one reaches the most devices that none before it did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Placements whose exact overlaps are counted at once; a count returns up to 2 ** CANDIDATES rows.
CANDIDATES = 10
_STEPS = "step int, sources string, channels string, new_devices long, total_reach long"


def placement_reach_plan(exposure: DataFrame) -> DataFrame:
    """Greedy media plan over exposure rows: `step, sources, channels, new_devices, total_reach`.

    Rows lacking source, channel or device don't count. Ties go to the smallest source, then channel. The plan ends
    when no placement adds a device.

    Devices are first counted by the set of placements that reaches them, and sets stay in Spark. What a placement adds
    can only shrink from step to step, so its last known value bounds it. Only the most promising placements are
    counted anew, by every combination of them, which settles all steps until an old bound comes out on top.
    """
    spark = exposure.sparkSession
    pairs = exposure.dropna(subset=["sources", "channels", "device_num"]).select("sources", "channels", "device_num").distinct().checkpoint()
    placements = pairs.groupBy("sources", "channels").count().withColumn(
        "number", F.row_number().over(Window.orderBy("sources", "channels")))
    numbered = [(r.number, r.sources, r.channels, r["count"]) for r in placements.collect()]  # one row for each placement
    names = {number: (sources, channels) for number, sources, channels, _ in numbered}
    numbers = spark.createDataFrame([r[:3] for r in numbered], "number int, sources string, channels string")
    sets = (pairs.join(numbers, ["sources", "channels"]).groupBy("device_num").agg(F.sort_array(F.collect_set("number")).alias("placements"))
            .groupBy("placements").agg(F.count(F.lit(1)).alias("devices")).checkpoint())

    bounds, steps, total = {number: count for number, _, _, count in numbered}, [], 0
    while any(bounds.values()):
        leading = sorted(bounds, key=lambda p: (-bounds[p], p))
        tried, others = leading[:CANDIDATES], leading[CANDIDATES:]
        combinations = _combinations(sets, [p for p, _, _ in steps], tried)
        best_other = (-bounds[others[0]], others[0]) if others else (0, 0)
        while tried:
            added = {p: sum(n for mask, n in combinations.items() if mask >> i & 1) for i, p in enumerate(leading[:CANDIDATES]) if p in tried}
            bounds.update(added)
            best = min(added, key=lambda p: (-added[p], p))
            if not added[best] or (-added[best], best) > best_other:
                break
            total += added[best]
            steps.append((best, added[best], total))
            tried.remove(best)
            del bounds[best]
            at = leading.index(best)
            combinations = {mask: n for mask, n in combinations.items() if not mask >> at & 1}
    return spark.createDataFrame([(i + 1, *names[p], new, reach) for i, (p, new, reach) in enumerate(steps)], _STEPS)


def _combinations(sets: DataFrame, chosen: list[int], tried: list[int]) -> dict[int, int]:
    """Devices not reached by `chosen`, by which of the `tried` placements (as bits) reach them."""
    free = sets.where(~F.arrays_overlap("placements", F.array(*map(F.lit, chosen)))) if chosen else sets
    mask = sum((F.array_contains("placements", p).cast("int") * (1 << i) for i, p in enumerate(tried)), F.lit(0))
    return {r["mask"]: r["devices"] for r in free.groupBy(mask.alias("mask")).agg(F.sum("devices").alias("devices")).collect()}
