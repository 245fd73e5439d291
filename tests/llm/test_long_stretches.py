"""Personal data in long runs of numbers. All numbers are made up."""

import random
import time

import pytest

from adfunnel.llm import personal_data


@pytest.fixture(scope="module")
def numbers():
    chance = random.Random(8)
    return " ".join(str(chance.randrange(10 ** chance.randint(1, 12))) for _ in range(4000))


def test_long_stretches_are_read_as_one(numbers, monkeypatch):
    tagger = personal_data.default_tagger()
    cut = personal_data.tagged_spans(tagger, [numbers, "call 555 014 2030 now"])
    monkeypatch.setattr(personal_data, "LONG", len(numbers) + 1)
    assert cut == personal_data.tagged_spans(tagger, [numbers, "call 555 014 2030 now"])
    assert len(cut[0]) > 50


def test_work_grows_with_length_only(numbers):
    tagger = personal_data.default_tagger()
    start = time.process_time()
    personal_data.tagged_spans(tagger, [numbers])
    once, start = time.process_time() - start, time.process_time()
    personal_data.tagged_spans(tagger, [" ".join([numbers] * 8)])
    assert time.process_time() - start < 30 * once + 1
