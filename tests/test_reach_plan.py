"""The greedy media plan against a plain greedy loop. Devices and placements are made up."""

import random

from adfunnel.operators import reach_plan

COLUMNS = "sources string, channels string, device_num string"


def plain_plan(rows):
    reached = {}
    for source, channel, device in rows:
        if None not in (source, channel, device):
            reached.setdefault((source, channel), set()).add(device)
    steps, seen = [], set()
    while reached:
        best = min(reached, key=lambda p: (-len(reached[p] - seen), p))
        new = reached.pop(best) - seen
        if not new:
            break
        seen |= new
        steps.append((len(steps) + 1, *best, len(new), len(seen)))
    return steps


def test_equals_a_greedy_loop(spark, monkeypatch):
    chance = random.Random(3)
    rows = [(f"s{chance.randrange(5)}", f"c{int(chance.paretovariate(1)) % 7}", f"d{int(chance.paretovariate(0.7)) % 400}") for _ in range(3000)]
    rows += rows[:50] + [("s1", "c1", ""), (None, "c1", "x"), ("s1", None, "x"), ("s1", "c1", None)]
    for candidates in (10, 2):
        monkeypatch.setattr(reach_plan, "CANDIDATES", candidates)
        assert [tuple(r) for r in reach_plan.placement_reach_plan(spark.createDataFrame(rows, COLUMNS)).collect()] == plain_plan(rows)


def test_ties_and_empty_tables(spark):
    rows = [("b", "x", "1"), ("a", "y", "2"), ("a", "x", "3"), ("c", "x", "1")]
    assert [tuple(r) for r in reach_plan.placement_reach_plan(spark.createDataFrame(rows, COLUMNS)).collect()] == [
        (1, "a", "x", 1, 1), (2, "a", "y", 1, 2), (3, "b", "x", 1, 3)]
    assert reach_plan.placement_reach_plan(spark.createDataFrame([], COLUMNS)).count() == 0
