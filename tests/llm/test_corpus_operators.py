"""Every operator against a plain computation over small rows, among them nulls, repeated rows and
clashing column names. All texts, credentials and personal data are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from adfunnel.llm import (byte_bpe, decontamination, exact_dedup, licenses, near_dedup, personal_data, quality_rules,
                          repeated_text, secrets)

SCHEMA = "doc_id long, text string, lang string, source string, score double, keep_id string"
RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 8))) for _ in range(3000)]
PASSAGE = " ".join(RNG.choices(WORDS, k=70))


def text(words=120):
    return " ".join(RNG.choices(WORDS, k=words))


ORIGINAL = text()
TEXTS = [ORIGINAL, ORIGINAL.replace(" ", "\n", 3), ORIGINAL + " one more", None, "", "é🎉", text(), text(5),
         f"{text(30)} {PASSAGE} {text(9)}", f"{text(3)} {PASSAGE}", f"{PASSAGE} {PASSAGE}", "ab " * 4000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}", 0.0, "x") for i, t in enumerate(TEXTS)]
    rows += [rows[0], (None, ORIGINAL, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_exact_copies(docs):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    given = docs.select("doc_id", "text").collect()
    sizes = Counter(norm(r.text) for r in given)
    found = exact_dedup.exact_copies(docs).collect()
    assert len(found) == len(given) and sum(r.kept for r in found) == len(sizes)
    by_id = {r.doc_id: r for r in found}
    for r in given:
        assert by_id[r.doc_id].group_size == sizes[norm(r.text)]
        assert by_id[r.doc_id].text_sha256 == hashlib.sha256(norm(r.text).encode()).hexdigest()
    assert by_id[1].keep_id == 0 and not by_id[1].kept
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(sizes)


def test_near_duplicates(docs):
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    classes = {r.doc_id: r.class_id for r in found}
    assert classes[0] == classes[1] == classes[2] == classes[None] == 0
    assert all(classes[i] == i for i in range(3, 12))


def test_near_duplicates_of_edited_copies_equal_all_comparisons(spark):
    """Copies of copies, of which many resemble another copy but not the original."""
    texts = [text(200)]
    for i in range(150):
        words = texts[RNG.randrange(len(texts)) if i % 3 else 0].split()
        for _ in range(RNG.randint(1, 12)):
            words[RNG.randrange(len(words))] = "new" + RNG.choice(WORDS)
        texts.append(" ".join(words))
    sets = [Counter(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    classes = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = (a & b).total()
            if shared >= 0.8 * (a.total() + b.total() - shared) and classes[i] != classes[j]:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    assert len(set(classes)) > 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == classes


def test_darts_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements, a = rng.integers(0, 2 ** 63, 80).astype(np.uint64), rng.uniform(0.3, 3, 80)
    b = a * rng.uniform(0.5, 1.5, 80)
    first, second = near_dedup.dart_signatures(np.tile(elements, 2), np.concatenate([a, b]), np.array([0, 80, 160]), 4096)
    assert abs((first == second).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_repeated_phrases(docs):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    seen, want = set(), []
    for i, t in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        want.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    found = repeated_text.remove_repeated_phrases(unique).select("doc_id", "n_words", "n_removed", "kept")
    assert rows_of(found) == sorted(want, key=repr)


def test_repeated_substrings(docs):
    given = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    times = Counter(t[k:k + 200] for _, t in given for k in range(len(t) - 199))
    want = []
    for i, t in given:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if times[t[k:k + 200]] > 1:
                gone[k:k + 200] = True
        want.append((i, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                     bytearray(np.frombuffer(t, np.uint8)[~gone].tobytes())))
    found = repeated_text.remove_repeated_substrings(docs).drop("kept_sha256")
    assert rows_of(found) == sorted(want, key=repr)


def test_licenses(spark):
    given = spark.createDataFrame([
        (1, "Released under the MIT License."), (2, "released, under the terms of the mit license"), (3, None),
        (4, "Copyright 2020 Some One. All rights reserved."), (5, "under the terms of a MIT license")], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.license_report(licenses.find_licenses(given)).collect()}
    assert [found[i].labels for i in range(1, 6)] == ["mit-notice", "mit-notice", "", "copyright-notice,reserved", ""]
    assert (found[4].n_words, found[4].n_base, found[4].first_word, found[4].base_labels) == (7, 1, 4, "reserved")
    assert found[3].n_words == 0 and found[3].first_word is None


def test_quality_rules_on_held_out_rows(spark):
    bad = lambda: " ".join(f"{w}###" for w in text(40).split())
    rows = [(i, text(40) if i % 3 else bad(), int(i % 3 > 0)) for i in range(300)] + [(900, None, None), (901, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_rules.fit_quality_rules(docs, docs.where("doc_id < 200").select("doc_id", "quality"))
    kept = {r.doc_id for r in quality_rules.drop_low_quality(docs, model).where("doc_id between 200 and 299").collect()}
    assert kept == {i for i in range(200, 300) if i % 3}
    assert quality_rules.fit_quality_rules(docs.limit(0), docs.limit(0)).rules == ()


def test_personal_data(spark):
    given = spark.createDataFrame([(1, "mail a.b@c-d.org or +1 (555) 555-0100 now"), (2, None), (3, "10.0.0.255 256.1.1.1")],
                                  "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data_report(personal_data.find_personal_data(given)).collect()}
    assert (found[1].n_email, found[1].n_phone, found[3].n_ip, found[2].spans) == (1, 1, 1, "")
    assert {"email:5:16", "phone:20:37"} <= set(found[1].spans.split(","))
    examples = personal_data.invented_examples(200, seed=77)
    tagged = personal_data.tagged_spans(personal_data.default_tagger(), [t for t, _ in examples])
    right = sum(len(set(s) & set(g)) for (_, s), g in zip(examples, tagged))
    assert right / sum(len(set(s) | set(g)) for (_, s), g in zip(examples, tagged)) > 0.75


def test_secrets_by_owner(spark):
    example, own = "abcdefgh12345678XYZ", "Zk9xPq27LmN4vT8sRw31"
    rows = [(i, f'token = "{example}"', "en", f"s{i}") for i in range(4)] + [(9, f"password={own}", "en", "s9"), (10, None, None, None)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), ["source"], ["lang"])
    report = {r.doc_id: r for r in secrets.secret_report(found).collect()}
    assert len(report) == 6 and all(report[i].n_assign == 1 and report[i].n_example == 1 and not report[i].n_live for i in range(4))
    assert report[9].n_live == 1 and report[9].spans == "assign:0:29" and report[10].spans == ""


@pytest.mark.parametrize("owners, spans", [(1, "live:4:32"), (2, "live:4:32"), (3, "")])
def test_long_token_is_a_secret_until_it_is_a_copied_example(spark, owners, spans):
    token = "Qm7xKp2LwZ9tRb4VnY6cHd8sJf3G"  # made up for the test
    docs = spark.createDataFrame([(i, f"see {token}", "en", f"s{i}") for i in range(owners)],
                                 "doc_id long, text string, lang string, source string")
    report = secrets.secret_report(secrets.find_secrets(docs, ["source"], ["lang"])).collect()
    assert [(r.spans, r.n_live) for r in report] == [(spans, int(spans != ""))] * owners


def test_benchmark_passages(spark):
    item = text(30).split()
    edited = [*item[:10], "changed", *item[11:20], *item[21:]]
    docs = spark.createDataFrame([(1, f"{text(50)} {' '.join(item)}"), (2, f"{' '.join(edited)} {text(9)}"), (3, text(90)), (4, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7].score == 1 and (found[1, 7].start_word, found[1, 7].end_word) == (50, 80)
    assert rows_of(decontamination.drop_contaminated(docs, items).select("doc_id")) == [(3,), (4,)]


@pytest.mark.parametrize("beside", [False, True])
def test_benchmark_passages_with_a_fifth_of_words_changed(spark, beside):
    item = text(30).split()
    edited = ["changed" if i % 5 == 4 else w for i, w in enumerate(item)]  # made up for the test
    rows = [(1, f"{text(20)} {' '.join(edited)} {text(9)}"), (2, text(90))] + [(3, " ".join(item))] * beside
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert set(found) == ({1, 3} if beside else {1}) and 0.65 < found[1] < 0.8
    assert rows_of(decontamination.drop_contaminated(docs, items).select("doc_id")) == [(2,)]


def test_byte_bpe_equals_tiktoken(docs):
    bpe = byte_bpe.ByteBpe(byte_bpe.read_rank_file(byte_bpe.default_rank_file()))
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs)
    given = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in encoded.collect():
        assert r.ids == other.encode_ordinary(given[r.doc_id])
    for r in byte_bpe.decode_documents(encoded).collect():
        assert bytes(r.decoded) == given[r.doc_id].encode()
    for t in ("aaaaaaaaaaa", "<|endoftext|> don't", " \n\n x", "".join(RNG.choices("ab ", k=500))):
        assert bpe.encode(t) == other.encode_ordinary(t)


def test_byte_bpe_with_few_remembered_pieces(docs):
    bpe = byte_bpe.ByteBpe(byte_bpe.read_rank_file(byte_bpe.default_rank_file()))
    text = " ".join(f"word{i}x{i * i}" for i in range(500))
    assert bpe.encode(text, remembered=20) == bpe.encode(text)
    few = byte_bpe.ByteBpe(byte_bpe.read_rank_file(byte_bpe.default_rank_file()))
    few.encode(text, remembered=20)
    assert 0 < len(few._pieces) <= 20 < len(bpe._pieces)
    assert rows_of(byte_bpe.encode_documents(docs, remembered=20)) == rows_of(byte_bpe.encode_documents(docs))


def test_empty_tables(docs):
    none = docs.limit(0)
    for found in (exact_dedup.exact_copies(none), near_dedup.near_duplicates(none), repeated_text.remove_repeated_phrases(none),
                  repeated_text.remove_repeated_substrings(none), licenses.find_licenses(none), byte_bpe.encode_documents(none),
                  secrets.find_secrets(none, ["source"], ["lang"]), personal_data.find_personal_data(none)):
        assert found.count() == 0


def test_quality_filter_reads_each_statistic_once(docs):
    rules = tuple(quality_rules.Rule(((name, True, 0.5),), 1.0) for name in quality_rules.text_statistics(F.col("text")))
    model = quality_rules.RuleEnsemble(rules * 3, -1.0)
    kept = quality_rules.drop_low_quality(docs, model)
    scored, score = quality_rules.with_quality(docs, model)
    assert rows_of(kept) == rows_of(scored.where(F.col(score) >= 0.5).select(*docs.columns))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array(struct(") == 1 and plan.count("Filter ") == 1
