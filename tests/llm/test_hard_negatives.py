"""Hard negatives against scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adfunnel.llm.hard_negatives import mine_hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, id string"


def all_pairs(rows, positives=5, negatives=5):
    kept = {}
    for vec, values, label in rows:
        if None in (vec, values, label) or any(v is None or not math.isfinite(v) for v in values):
            continue
        kept[vec] = (label, [math.floor(256 * float(np.float32(v))) for v in values])
    found = set()
    for anchor in (i for i in kept if i % 10 == 0):
        score = {i: sum(a * b for a, b in zip(kept[anchor][1], v)) for i, (_, v) in kept.items() if i != anchor}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if kept[i][0] == kept[anchor][0]][:positives]:
            near = [i for i in ranked if kept[i][0] != kept[anchor][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(anchor, p, r + 1, i, score[p], score[i]) for r, i in enumerate(near[:negatives])}
    return found


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*r, "own") for r in rows], VECTORS).repartition(4)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **options).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("dimensions", [3, 64, 100])
def test_equals_all_pairs(spark, dimensions):
    random = np.random.default_rng(dimensions)
    centers = random.normal(size=(6, dimensions))
    rows = [(i, (centers[i % 6] + random.normal(size=dimensions)).tolist(), int(random.integers(4))) for i in range(500)]
    rows += [(600 + i, rows[10][1], i % 3) for i in range(40)]  # equal vectors, so scores tie
    rows += [(700, None, 1), (701, rows[0][1], None), (None, rows[0][1], 1), (710, [math.nan] * dimensions, 1),
             (711, [None] + [1.0] * (dimensions - 1), 1), (720, [0.0] * dimensions, 2)]
    assert mined(spark, rows + rows[:3], anchor_bytes=9000) == all_pairs(rows)


def test_shorter_vectors_single_labels_and_empty_tables(spark):
    rows = [(0, [1.0, 2.0], 1), (1, [1.0], 1), (2, [0.9], 2), (3, [], 2)]
    assert mined(spark, rows) == {(0, 1, 1, 2, 65536, 256 * 230)}
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 1)]) == set()
    assert mined(spark, []) == set()
