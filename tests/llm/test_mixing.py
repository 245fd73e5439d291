"""Mixing of sources against plain computations."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adfunnel.llm.mixing import _good_ones, mix_sources, place_in_mix, source_targets

DOCS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def shared_by_weight(sizes, weights, most=3):
    """Targets by sharing what exceeds a source's most again and again."""
    total, fixed = float(sum(sizes.values())), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in fixed}
        left = total - sum(fixed.values())
        shares = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        above = [s for s in rest if shares[s] > most * sizes[s]]
        if not above:
            return fixed | shares
        fixed |= {s: most * sizes[s] for s in above}


def test_targets_equal_repeated_sharing(spark):
    sizes = {1: 10, 2: 500, 3: 0, 4: 9000, 5: 70, 6: 300}
    weights = {1: 3.0, 2: 1.0, 3: 2.0, 4: 1.0, 5: 8.0, 6: 2.5}
    rows = spark.createDataFrame([(n, sizes[n], weights[n]) for n in sizes], "number int, size long, weight double")
    got = {r.number: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(shared_by_weight(sizes, weights))


def test_sources_without_weight_get_nothing_and_the_rest_stops_at_its_most(spark):
    rows = spark.createDataFrame([(1, 10, 1.0), (2, 90, None), (3, 5, -1.0)], "number int, size long, weight double")
    assert {r.number: r.target for r in source_targets(rows).collect()} == {1: 30.0, 2: 0.0, 3: 0.0}


def test_draws_follow_the_hypergeometric_distribution(spark):
    chances = spark.range(0, 2000).select(((F.col("id") + 0.5) / 2000).alias("u"))
    n = lambda x: F.lit(x).cast("long")
    got = [r.n for r in chances.select(_good_ones(n(30), n(70), n(20), F.col("u")).alias("n")).collect()]
    assert sum(got) / len(got) == pytest.approx(6.0, abs=0.02)
    variance = sum((x - 6) ** 2 for x in got) / len(got)
    assert variance == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.03)
    edges = chances.select(_good_ones(n(5), n(0), n(3), F.col("u")).alias("all"), _good_ones(n(0), n(5), n(3), F.col("u")).alias("none"))
    assert {tuple(r) for r in edges.collect()} == {(3, 0)}


def made_up_docs(spark):
    rows = [(i, "word " * (i % 17 + 1), "abc"[i % 3] if i % 10 else None) for i in range(600)]
    rows += [(1000, None, "a"), (1001, "", "a"), (None, "no id", "b"), (None, "no id", "b"), (1002, "long " * 3000, "c")]
    return spark.createDataFrame(rows, DOCS)


def test_sources_meet_their_targets_and_shards_are_even(spark):
    docs = made_up_docs(spark)
    weights = spark.createDataFrame([("a", 1.0), ("b", 4.0), ("c", 1.0), (None, 2.0)], WEIGHTS)
    placed = place_in_mix(docs, weights, keep=["doc_id", "source"], block_size=100, shard_size=1000).collect()
    assert len(placed) == docs.count()
    taken, targets, shards = Counter(), {}, defaultdict(int)
    for r in placed:
        taken[r.doc.source] += r.size * len(r.shards)
        targets[r.doc.source] = r.target
        assert len(r.shards) <= 3
        for s in r.shards:
            shards[s] += r.size
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in placed))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 20 or source == "c" and target < 3000
    assert min(shards) == 0 and len(shards) > 5


def test_mix_repeats_rows_as_placed_and_reruns_agree(spark):
    docs = made_up_docs(spark).withColumn("shard", F.lit("own"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 4.0), (None, 2.0)], WEIGHTS)
    options = {"block_size": 100, "shard_size": 1000, "seed": 7}
    first = mix_sources(docs, weights, **options)
    assert first.columns == ["doc_id", "text", "source", "shard", "_shard"]
    rows = [tuple(r) for r in first.collect()]
    assert rows == [tuple(r) for r in mix_sources(docs.repartition(5), weights, **options).collect()]
    placed = place_in_mix(docs, weights, **options).collect()
    want = Counter((r.doc.doc_id, s) for r in placed for s in r.shards)
    assert Counter((r[0], r[4]) for r in rows) == want
    assert all(r[2] != "c" for r in rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    weights = spark.createDataFrame([("a", 1.0)], WEIGHTS)
    assert mix_sources(none, weights).count() == 0
    empty = spark.createDataFrame([(1, None, "a"), (2, "", None)], DOCS)
    assert [(r.size, r.target, r.shards) for r in place_in_mix(empty, weights).collect()] == [(0, 0.0, [])] * 2
