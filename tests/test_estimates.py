"""Approximate jobs against brute force, the identity graph against a breadth-first search,
and the propensity model against held-out accuracy."""

from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from adfunnel.operators import detail, identity_graph, sketches
from adfunnel.plans import estimates, layers, models
from adfunnel.sources.inputs import read_session_log

from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_approx_reach_within_error(spark, tables):
    exact = {(r.sources, r.channels, r.device_type, r.bdp_day): r.user_count
             for r in layers.dm_customer_sources(spark, tables).collect()}
    approx = estimates.approx_daily_reach(spark, tables).collect()
    assert len(approx) == len(exact)
    within5 = 0
    for r in approx:
        e = exact[(r.sources, r.channels, r.device_type, r.bdp_day)]
        assert abs(r.approx_reach - e) <= max(0.10 * e, 3)
        within5 += abs(r.approx_reach - e) <= max(0.05 * e, 2)
    assert within5 >= 0.95 * len(approx)


def test_frequency_quantiles_within_rank_error(spark, tables):
    log = read_session_log(spark, tables)
    per = (detail.dw_exposure(log).where(F.col("device_num").isNotNull())
           .groupBy("bdp_day", "device_num").count().collect())
    by_day = defaultdict(list)
    for r in per:
        by_day[r.bdp_day].append(r["count"])
    for r in estimates.approx_frequency_quantiles(spark, tables).collect():
        values = sorted(by_day[r.bdp_day])
        n = len(values)
        assert r.devices == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_match_brute_force(spark, tables):
    log = read_session_log(spark, tables).where(F.col("device_num").isNotNull())
    per = log.groupBy("bdp_day", "device_num").count()
    total = per.groupBy("bdp_day").agg(F.sum("count").alias("n"))
    exact = {(r.bdp_day, r.device_num): (r["count"], r.n) for r in per.join(total, "bdp_day").collect()}
    got = {(r.bdp_day, r.device_num): r.est_rows for r in estimates.approx_top_devices(spark, tables).collect()}
    for key, (rows, n) in exact.items():
        if rows >= 0.01 * n:
            assert key in got
        if rows < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        rows, n = exact[key]
        assert abs(est - rows) <= 0.001 * n


def test_heavy_hitter_summaries_stay_bounded_with_a_skewed_partition(spark):
    # made-up rows: one hot device holding a third of the rows and many one-off devices
    rows = [("2025-05-01", "hot")] * 3000 + [("2025-05-01", f"d{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "bdp_day string, device_num string").coalesce(1)
    got = sketches.approx_top_devices(df, share=0.01, counters=500).collect()
    assert [r.device_num for r in got] == ["hot"]
    # Misra-Gries undercounts by at most N / (counters + 1)
    assert 3000 - 9000 / 501 <= got[0].est_rows <= 3000


def test_sampled_estimate_totals(spark, tables):
    rows = estimates.sampled_funnel_estimate(spark, tables).collect()
    exact = sum(r.exact_rows for r in rows)
    assert exact == read_session_log(spark, tables).count()
    assert abs(sum(r.est_rows for r in rows) - exact) <= 0.10 * exact


def _bfs_components(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for start in adj:
        if start in comp:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            for nxt in adj[queue.popleft()]:
                if nxt not in seen:
                    seen.add(nxt)
                    queue.append(nxt)
        label = min(seen)
        for node in seen:
            comp[node] = label
    return comp


def test_components_match_breadth_first_search(spark, tables):
    # a long chain as well, whose diameter would need many rounds of plain label propagation
    chain = [(f"c:{i:03d}", f"c:{i + 1:03d}") for i in range(60)]
    made_up = chain + [("x:b", "x:a"), ("x:c", "x:b"), ("y:1", "y:2")]
    df = spark.createDataFrame([(min(a, b), max(a, b)) for a, b in made_up], "src string, dst string")
    got = {r.node: r.component for r in identity_graph.connected_components(df).collect()}
    assert got == _bfs_components(made_up)
    edges = identity_graph.identity_edges(read_session_log(spark, tables))
    want = _bfs_components([(r.src, r.dst) for r in edges.collect()])
    got = {r.node: r.component for r in estimates.identity_graph_components(spark, tables).collect()}
    assert got == want
    assert not any(n.startswith("d:") and set(n[2:]) == {"0"} for n in got)


def test_click_model_beats_chance_on_held_out_days(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from adfunnel.operators import models as model_ops
    tables = data_dir("sf0.1")
    log = read_session_log(spark, tables)
    scores = models.click_propensity_scores(spark, tables)
    labels = model_ops.session_features(log, detail.dw_customer(log), "03", "04").where("anchor_day >= '2025-05-24'")
    joined = scores.join(labels.select("release_session", "label"), "release_session")
    assert joined.count() == scores.count() == labels.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    mean_score, rate = joined.agg(F.avg("score"), F.avg("label")).first()
    assert auc >= 0.57
    assert abs(mean_score - rate) <= 0.25 * rate
