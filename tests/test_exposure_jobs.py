"""Frequency caps, removal credit and reach summaries against plain computations. The logs are made up."""

import random
from collections import defaultdict

import numpy as np
import pytest

from adfunnel.operators import removal_credit
from adfunnel.plans import estimates
from adfunnel.schema import LOG_SCHEMA
from adfunnel.sources.inputs import read_session_log

from tests.conftest import data_dir

DAY_MS = 24 * 3_600_000


def made_up_log(seed, devices=12, rows=600):
    chance = random.Random(seed)
    pick = lambda *options: chance.choice(options)
    log = [(pick(*(f"s{i}" for i in range(80)), None), pick("03", "03", "03", "04", "06", "01"), pick(*(f"d{i}" for i in range(devices)), "000", "", None),
            "1", pick("a", "b", None), pick("x", "y", "z"), "{}", pick(None, *(chance.randrange(20 * DAY_MS) for _ in range(20))), "2025-05-01")
           for _ in range(rows)]
    return log + log[:40] + [(*log[0][:7], 5, "2025-05-01"), (*log[0][:7], 5, "2025-05-02")]


def first_null(row, *columns):
    return [(row[c] is not None, row[c]) for c in columns]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def chance_to_register(steps, start="start"):
    """Solves the chain of (source, target) counts for the chance to get from the start to a registration."""
    names = sorted({s for s, _ in steps}, key=repr)
    total = {s: sum(n for (a, _), n in steps.items() if a == s) for s in names}
    matrix, win = np.eye(len(names)), np.zeros(len(names))
    for (a, b), n in steps.items():
        if b == "registered":
            win[names.index(a)] += n / total[a]
        elif b in names:
            matrix[names.index(a), names.index(b)] -= n / total[a]
    return np.linalg.solve(matrix, win)[names.index(start)]


def test_removal_credit_equals_chains_with_each_placement_cut_out(spark):
    log, steps, registered = made_up_log(2), defaultdict(int), 0
    paths = defaultdict(list)
    for r in set(log):
        if r[1] in ("03", "04", "06") and r[7] is not None and (r[2] or "").strip("0"):
            paths[r[2]].append(r)
    for rows in paths.values():
        at = "start"
        for r in sorted(rows, key=lambda r: (r[7], r[1], first_null(r, 4, 5))):
            if r[1] != "06":
                steps[at, (r[4], r[5])] += 1
                at = (r[4], r[5])
            elif at != "start":
                steps[at, "registered"] += 1
                registered, at = registered + 1, "start"
        if at != "start":
            steps[at, "lost"] += 1
    whole = chance_to_register(steps)
    effect = {}
    for place in {a for a, _ in steps} - {"start"}:
        cut = defaultdict(int)
        for (a, b), n in steps.items():
            cut[a, "lost" if b == place else b] += n
        effect[place] = 1 - chance_to_register(cut) / whole
    got = {(r.sources, r.channels): r for r in removal_credit.placement_removal_credit(spark.createDataFrame(log, LOG_SCHEMA)).collect()}
    assert {p: r.removal_effect for p, r in got.items()} == pytest.approx(effect)
    assert {p: r.credit for p, r in got.items()} == pytest.approx({p: registered * e / sum(effect.values()) for p, e in effect.items()})


def test_removal_credit_by_hand(spark):
    row = lambda stage, source, ct: ("s", stage, "d", "1", source, "c", "{}", ct, "2025-05-01")
    log = [row("03", "a", 1), row("06", "a", 2), row("03", "a", 3), row("03", "b", 4), row("06", "b", 5), row("03", "b", 6)]
    got = rows_of(removal_credit.placement_removal_credit(spark.createDataFrame(log, LOG_SCHEMA)))
    # Start leads to a twice and to b once; a registers half the time and else leads to b, which registers half the time.
    chance = 2 / 3 * (1 / 2 + 1 / 2 * 1 / 2) + 1 / 3 * 1 / 2
    effects = [1 - 1 / 3 * 1 / 2 / chance, 1 - 2 / 3 * 1 / 2 / chance]
    assert got == [("a", "c", pytest.approx(effects[0]), pytest.approx(2 * effects[0] / sum(effects))),
                   ("b", "c", pytest.approx(effects[1]), pytest.approx(2 * effects[1] / sum(effects)))]
    assert removal_credit.placement_removal_credit(spark.createDataFrame(log[:1], LOG_SCHEMA)).count() == 0


def test_reach_summaries_come_close(spark):
    tables = data_dir("sf0.01")
    reached = defaultdict(set)
    for r in read_session_log(spark, tables).where("release_status = '01' and sources is not null and device_num is not null").collect():
        reached[r.sources, r.bdp_day].add(r.device_num)
    days = [f"2025-05-{d:02}" for d in range(1, 31)]
    sources = sorted({s for s, _ in reached})
    want = {}
    for i in range(24):
        sets = {s: set().union(*(reached.get((s, d), set()) for d in days[i:i + 7])) for s in sources}
        want |= {(days[i], a, b): (len(sets[a] | sets[b]), len(sets[a] & sets[b])) for a in sources for b in sources if a <= b and sets[a] and sets[b]}
    got = {(r.begin_day, r.source_a, r.source_b): (r.reach_either, r.reach_both)
           for r in estimates.reach_overlap_ranges(spark, tables, "2025-05-01", "2025-05-31").collect()}
    assert got.keys() == want.keys()
    off = [max(abs(g - w) for g, w in zip(got[k], want[k])) / max(1, want[k][0]) if max(abs(g - w) for g, w in zip(got[k], want[k])) > 2 else 0 for k in want]
    assert max(off) <= 0.1 and sum(o > 0.05 for o in off) <= 0.05 * len(off)
