"""Column expressions: payload parsing, identity-card rules, age bands, day ranges."""

import pytest
from pyspark.sql import functions as F

from adfunnel.functions.identity import age_band, age_from_idcard, gender_from_idcard, idcard_shape
from adfunnel.functions.payload import payload_columns, payload_is_object
from adfunnel.functions.codes import is_valid_stage, stage_label
from adfunnel.functions.clock import hour_start_ms, utc_date, utc_hour
from adfunnel.sources.days import DayRange, DaySet


def test_payload_values_only_from_strict_objects(spark):
    # made-up payloads, some deliberately malformed
    cases = [
        ('{"aid":"a1","idcard":"x"}', "a1", True),
        ('{"aid":"a1", "idcard":"x"}', "a1", True),   # spaces after commas
        ('{"aid":null}', None, True),
        ('{"aid":""}', "", True),
        ('{}', None, True),
        ('{"aid":"城市"}', "城市", True),
        ("{'aid':'a1'}", None, False),              # single quotes
        ('{"aid":"a1"', None, False),               # truncated
        ('null', None, False),
        ('', None, False),
        ('[{"aid":"a1"}]', None, False),            # array
        ('{"aid":"a1"} trailing', None, False),     # text after the object
        (None, None, False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "exts string")
    out = payload_columns(df, ["aid"]).withColumn("ok", payload_is_object("exts")).collect()
    assert [(r.aid, r.ok) for r in out] == [(c[1], c[2]) for c in cases]


# Made up for the test: invented identity-card texts, as (idcard, age, gender, age_range) as of 2019
ID_CASES = [
    ("000000199001010011", 29, 1, "3"),
    ("00000020050101002X", 14, 0, "1"),
    ("id:000000199001010011", 29, 1, "3"),
    (" 000000199001010011", 29, 1, "3"),
    ("000000900101001", -6982, None, ""),
    ("0000001990", 29, None, "3"),
    ("000000201901010011", 0, 1, ""),
    ("unknown", None, None, ""),
    ("", None, None, ""),
    ("０００００００１９９０", None, None, ""),     # full-width digits are not digits
    (None, None, None, ""),
]


def test_identity_card_derivations(spark):
    df = spark.createDataFrame([(c[0],) for c in ID_CASES], "idcard string")
    out = df.select(age_from_idcard("idcard", 2019).alias("age"), gender_from_idcard("idcard").alias("g"))
    out = out.withColumn("band", age_band("age")).collect()
    assert [(r.age, r.g, r.band) for r in out] == [c[1:] for c in ID_CASES]


def test_default_as_of_year_is_the_landing_year(spark):
    df = spark.createDataFrame([("000000199001010011", "2025-05-01"), ("000000199001010011", "2019-09-24")],
                               "idcard string, bdp_day string")
    assert [r[0] for r in df.select(age_from_idcard("idcard")).collect()] == [35, 29]


@pytest.mark.parametrize("age,band", [(1, "1"), (17, "1"), (18, "2"), (25, "2"), (26, "3"), (35, "3"),
                                      (36, "4"), (45, "4"), (46, "5"), (100, "5"), (-1, ""), (0, ""),
                                      (101, ""), (None, "")])
def test_age_band_boundaries(spark, age, band):
    df = spark.createDataFrame([(age,)], "age int")
    assert df.select(age_band("age")).first()[0] == band


def test_idcard_shapes(spark):
    # made-up identity-card texts
    cases = [("11010119900101001X", "valid"), ("110101199001010011", "valid"), ("11010119900101001x", "malformed"),
             ("110101900101001", "malformed"), ("", "malformed"), (" 110101199001010011", "malformed"),
             (None, "missing")]
    df = spark.createDataFrame([(c[0],) for c in cases], "idcard string")
    assert [r[0] for r in df.select(idcard_shape("idcard")).collect()] == [c[1] for c in cases]


def test_stage_codes_are_exact_text(spark):
    cases = [("03", True, "exposure"), (" 03", False, None), ("3", False, None), ("07", False, None),
             (None, False, None), ("00", True, "non-target customer")]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    out = df.select(is_valid_stage("s"), stage_label("s")).collect()
    assert [tuple(r) for r in out] == [c[1:] for c in cases]


def test_clock_helpers_use_utc(spark):
    ct = 1746143999999  # 2025-05-01 23:59:59.999 UTC
    df = spark.createDataFrame([(ct,), (None,)], "ct long")
    out = df.select(utc_date("ct").cast("string"), utc_hour("ct"), hour_start_ms("ct")).collect()
    assert tuple(out[0]) == ("2025-05-01", 23, 1746140400000)
    assert tuple(out[1]) == (None, None, None)


def test_day_ranges():
    assert DayRange.of("2019-09-24", "2019-09-24").days() == ["2019-09-24"]
    assert DayRange.of("2019-09-24", "2019-09-25").days() == ["2019-09-24"]
    assert DayRange.of("2020-02-28", "2020-03-01").days() == ["2020-02-28", "2020-02-29"]
    for begin, end in [("2019-09-25", "2019-09-24"), ("2019-02-30", "2019-03-01"), ("2019-9-4", "2019-09-25")]:
        with pytest.raises(ValueError):
            DayRange.of(begin, end)
    assert DaySet.of(["2025-05-02", "2025-05-01", "2025-05-02"]).days() == ["2025-05-01", "2025-05-02"]


@pytest.mark.parametrize("text, valid", [
    ('{"aid":"a1"}', True), (' {"aid":"a1"} \n', True), ("{}", True), ('{"aid":"a1"} junk}', False),
    ('{"aid":"a1"}{"b":"2"}', False), ('{"aid":"a1"},{"x":"1"}', False), ('{"aid":"a1"}]{}', False),
    ("null", False), ("", False), ("[]", False), (None, False), ("{'aid':'a1'}", False), ('{"aid":"a1"', False)])
def test_nothing_may_follow_the_payload_object(spark, text, valid):
    row = payload_columns(spark.createDataFrame([(text,)], "exts string"), ["aid"]).withColumn("ok", payload_is_object("exts")).first()
    assert row.ok is valid and row.aid == ("a1" if valid and "aid" in text else None)
