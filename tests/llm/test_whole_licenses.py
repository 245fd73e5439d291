"""Whole licenses, shortened ones, and phrases against a plain scan."""

import random
import re

from adfunnel.llm import license_texts, licenses

DOCS = "doc_id long, text string"


def filled(template, optional, name="Some One"):
    """A text that a template describes, with or without its optional regions."""
    region = re.compile(r"<<beginOptional>>((?:(?!<<beginOptional>>).)*?)<<endOptional>>", re.S)
    while region.search(template):
        template = region.sub(r"\1" if optional else "", template)
    return re.sub(r"<<var;match=([^|>]*)[^>]*>>", r"\1", re.sub(r"<<var;words=\d+>>", name, template))


def report(spark, texts):
    found = licenses.license_report(licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)))
    return [r for r in sorted(found.collect(), key=lambda r: r.doc_id)]


def test_mandatory_wording_must_match_whole(spark):
    whole = {"mit": license_texts.MIT, "isc": license_texts.ISC, "bsd": license_texts.BSD,
             "apache-2.0-header": license_texts.APACHE_HEADER, "gpl-header": license_texts.GPL_HEADER}
    for label, template in whole.items():
        texts = [f"Intro. {filled(template, optional).lower()} The end." for optional in (True, False)]
        words = texts[1].split()
        changed = " ".join(w if i != len(words) - 12 else "changed" for i, w in enumerate(words))
        got = report(spark, [*texts, changed])
        assert [label in r.labels.split(",") for r in got] == [True, True, False], label
        assert [r.score for r in got[:2]] == [1.0, 1.0]
    opening = filled(license_texts.MIT, False).split("including without")[0]
    assert [(r.labels, r.score) for r in report(spark, [opening, None, ""])] == [("mit-opening", 0.75), ("", 0.0), ("", 0.0)]


def test_phrases_equal_a_plain_scan(spark):
    chance = random.Random(6)
    pieces = ["cc", "BY", "by", "general", "Public", "license", "all", "rights", "reserved", "é", "x1", "-", "\n", "cc-by", "ALL"]
    texts = [" ".join(chance.choices(pieces, k=chance.randrange(40))) for _ in range(300)]
    for text, r in zip(texts, report(spark, texts)):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
