"""Alignment of benchmark items against the textbook recurrence, and copies with more and more edits."""

import random

import numpy as np

from adfunnel.llm import decontamination
from adfunnel.llm.decontamination import GAP, MATCH, MISMATCH


def best_score(item, text):
    rows = np.zeros((len(item) + 1, len(text) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            rows[i, j] = max(0, rows[i - 1, j - 1] + (MATCH if a == b else MISMATCH), rows[i - 1, j] + GAP, rows[i, j - 1] + GAP)
    return rows.max() / (MATCH * len(item))


def test_alignments_of_many_pairs_equal_the_recurrence():
    random = np.random.default_rng(2)
    draw = lambda n: random.integers(5, 9, n).astype(np.uint64)
    items, texts = [draw(random.integers(1, 12)) for _ in range(200)], [draw(random.integers(1, 30)) for _ in range(200)]
    scores, begins, ends = decontamination.align(items, texts)
    for item, text, score, begin, end in zip(items, texts, scores, begins, ends):
        assert score == best_score(item, text)
        assert best_score(item, text[begin:end]) == score if score else begin == end


def edited(words, share, chance, vocabulary):
    out = []
    for word in words:
        kind = chance.choice("cda") if chance.random() < share else ""
        out += {"": [word], "c": [chance.choice(vocabulary)], "d": [], "a": [word, chance.choice(vocabulary)]}[kind]
    return out


def test_edited_copies_are_found_as_full_alignment_says(spark):
    chance = random.Random(9)
    vocabulary = [f"w{i}" for i in range(3000)]
    items = [chance.choices(vocabulary, k=30) for _ in range(300)]
    docs, want = [], {}
    for share in (0.0, 0.1, 0.2, 0.3, 0.6):
        for i, item in enumerate(items[:60]):
            copy = edited(item, share, chance, vocabulary)
            docs.append((len(docs), " ".join(chance.choices(vocabulary, k=20) + copy + chance.choices(vocabulary, k=20))))
            want[len(docs) - 1, i] = share, best_score(item, copy)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(900, None), (901, "")], "doc_id long, text string")
    found = decontamination.find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, item_id="doc_id")
    assert found.columns[:2] == ["doc_id", "item_doc_id"]
    got = {(r.doc_id, r.item_doc_id): r.score for r in found.collect()}
    assert got.keys() <= {k for k, (_, score) in want.items() if score >= 0.45}
    for share in (0.0, 0.1, 0.2, 0.3):
        due = [k for k, (s, score) in want.items() if s == share and score >= 0.5]
        assert sum(k in got for k in due) >= 0.95 * len(due)
