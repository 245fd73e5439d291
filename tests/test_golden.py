"""A hand-worked 20-row log and the six marts it must produce (ages as of 2019)."""

import pytest

from adfunnel.operators import detail, marts
from adfunnel.schema import LOG_SCHEMA

DAY1, DAY2 = "2019-09-24", "2019-09-25"
A = '{"idcard":"000000199001010011","area_code":"11","aid":"a1"}'
# Made up for the test: invented sessions, devices and identity-card numbers.
ROWS = [  # (session, stage, device, source, exts, day); device_type '1', channel 'c1', ct 0 everywhere
    ("r1", "01", "d1", "s1", A, DAY1),
    ("r2", "01", "d1", "s1", A.replace("a1", "a2"), DAY1),
    ("r3", "01", "d2", "s1", '{"idcard":"00000020050101002X","area_code":"12"}', DAY1),
    ("r4", "01", None, "s1", A, DAY1),
    ("r5", "01", "d3", "s2", "not json", DAY1),
    ("r1", "03", "d1", "s1", "{}", DAY1),
    ("r2", "03", "d1", "s1", "{}", DAY1),
    ("r3", "03", "d2", "s1", "{}", DAY1),
    ("r6", "03", "d9", "s1", "{}", DAY1),
    ("r4", "03", None, "s1", "{}", DAY1),
    ("r1", "03", "d1", "s1", "{}", DAY2),
    ("r1", "04", "d1", "s1", "{}", DAY1),
    ("r3", "04", "d2", "s1", "{}", DAY1),
    ("r5", "04", "d3", "s1", "{}", DAY1),
    ("r1", "06", "d1", "s1", '{"user_register":"u1"}', DAY1),
    ("r2", "06", "d1", "s1", '{"user_register":"u1"}', DAY1),
    ("r3", "06", "d2", "s1", '{"user_register":"u9"}', DAY1),
    ("r7", "00", "d4", "s1", "{}", DAY1),
    ("r1", "02", "d1", "s1", "{}", DAY1),
    ("r1", "05", "d1", "s1", "{}", DAY1),
]


@pytest.fixture(scope="module")
def frames(spark):
    log = spark.createDataFrame([(s, st, d, "1", src, "c1", e, 0, day) for s, st, d, src, e, day in ROWS], LOG_SCHEMA)
    users = spark.createDataFrame([("u1", 0), ("u2", 0)], "user_id string, ctime long")
    customer = detail.dw_customer(log, 2019)
    return {"log": log, "users": users, "customer": customer, "profile": detail.customer_profile(customer)}


def rows_of(df):
    return sorted((tuple(r) for r in df.drop("bdp_day").collect()), key=repr)


def test_customer_sources(frames):
    assert rows_of(marts.customer_sources(frames["customer"])) == sorted(
        [("s1", "c1", "1", 2, 3), ("s2", "c1", "1", 1, 1)], key=repr)


def test_customer_cube(frames):
    assert rows_of(marts.customer_cube(frames["profile"])) == sorted(
        [("s1", "c1", "1", "3", 1, "11", 1, 2), ("s1", "c1", "1", "1", 0, "12", 1, 1),
         ("s2", "c1", "1", "", None, None, 1, 1)], key=repr)


def test_exposure_sources(frames):
    out = marts.exposure_sources(detail.dw_exposure(frames["log"]), frames["profile"])
    assert rows_of(out) == [("s1", "c1", "1", 5, 0.4)]


def test_exposure_cube(frames):
    out = marts.exposure_cube(detail.dw_exposure(frames["log"]), frames["profile"])
    assert rows_of(out) == sorted([("s1", "c1", "1", "3", 1, "11", 4, 0.25), ("s1", "c1", "1", "1", 0, "12", 1, 1.0)],
                                  key=repr)


def test_click_cube(frames):
    out = marts.click_cube(detail.dw_click(frames["log"]), frames["profile"])
    assert rows_of(out) == sorted([("s1", "c1", "3", "a1", 1), ("s1", "c1", "3", "a2", 1), ("s1", "c1", "1", None, 0)],
                                  key=repr)


def test_register_users(frames):
    out = marts.register_users(detail.dw_register(frames["log"]), frames["users"])
    assert rows_of(out) == [("1", "s1", "c1", 1)]


def test_pre_aggregated_marts_equal_the_plain_pairing(frames):
    from pyspark.sql import functions as F
    from adfunnel.operators import joins
    pairs = joins.join_exposure_customer(detail.dw_exposure(frames["log"]), frames["profile"])
    plain = pairs.groupBy("sources", "channels", "device_type", "bdp_day").agg(
        F.count("device_num").alias("exposure_count"),
        (F.count_distinct("device_num") / F.count("device_num")).alias("exposure_rates"))
    fast = marts.exposure_sources(detail.dw_exposure(frames["log"]), frames["profile"])
    assert rows_of(plain) == rows_of(fast)
