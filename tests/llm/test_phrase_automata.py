"""Automata of recurring phrases against a search at every place."""

import numpy as np
import pytest

from adfunnel.llm import phrase_automata


@pytest.mark.parametrize("limit", [50_000, 3])
def test_every_occurrence_is_located(monkeypatch, limit):
    monkeypatch.setattr(phrase_automata, "PHRASES", limit)
    random = np.random.default_rng(4)
    words = random.choice(random.integers(0, 2 ** 48, 3, np.uint64), 900)
    ends = np.array([3, 3, 200, 450, 900])
    inside = [i for a, b in zip([0, *ends[:-1]], ends) for i in range(a, b - 3)]
    texts = {i: tuple(words[i:i + 4]) for i in inside}
    hashes = np.array([hash(texts[i]) for i in inside])
    phrases = np.array(inside)[phrase_automata.recurring(hashes)]
    assert len({texts[p] for p in phrases}) == len(phrases) == sum(list(texts.values()).count(t) > 1 for t in set(texts.values()))
    starts, numbers = phrase_automata.located(words, ends, phrases, 4)
    want = {(i, n) for i, t in texts.items() for n, p in enumerate(phrases) if texts[p] == t}
    assert len(starts) == len(want) and set(zip(starts.tolist(), numbers.tolist())) == want


def test_more_words_than_letters_below_the_surrogates_and_no_phrases():
    words = np.tile(np.arange(60_000, dtype=np.uint64), 2)
    starts, _ = phrase_automata.located(words, np.array([120_000]), np.arange(0, 59_999, 2), 2)
    assert len(starts) == 60_000
    assert len(phrase_automata.located(words, np.array([120_000]), np.arange(0), 2)[0]) == 0
    assert len(phrase_automata.recurring(np.arange(0))) == 0
