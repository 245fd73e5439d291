"""Jobs that keep stored tables: catalog databases, erasure, device history, upserts. All log rows, accounts and
requests are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from adfunnel.functions.payload import payload_columns, payload_is_object
from adfunnel.operators import detail
from adfunnel.plans import device_history, erasure, layers, merges, scoreboard
from adfunnel.schema import DAY, DW_CUSTOMER_SCHEMA, LOG_SCHEMA, TABLE_SCHEMAS
from adfunnel.sources.catalog import CatalogWarehouse
from adfunnel.sources.days import DayRange
from adfunnel.sources.inputs import SESSION_LOG, USERS, Database, read_session_log, read_users
from adfunnel.sources.warehouse import Warehouse

from tests.conftest import data_dir

DAYS = DayRange.of("2025-05-01", "2025-05-05")


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def contents(wh):
    return {t: rows_of(wh.read(t)) for t in TABLE_SCHEMAS}


def test_catalog_tables_loaded_in_two_runs_equal_one_run_into_a_folder(spark, tables, tmp_path):
    wh = CatalogWarehouse.create(spark, "ads_two_runs", str(tmp_path / "db"))
    read_session_log(spark, tables).write.partitionBy(DAY).saveAsTable(wh.name(SESSION_LOG))
    spark.read.parquet(f"{tables}/{USERS}.parquet").write.saveAsTable(wh.name(USERS))
    folder = Warehouse.fresh(spark, "one-run")
    try:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        for days in (("2025-05-01", "2025-05-03"), ("2025-05-03", "2025-05-05"), ("2025-05-01", "2025-05-03")):
            layers.run_backfill(spark, Database("ads_two_runs"), wh, DayRange.of(*days), 2025)
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
        layers.run_backfill(spark, tables, folder, DAYS, 2025)
        assert contents(wh) == contents(folder)
        assert rows_of(scoreboard.daily_scoreboard(wh)) == rows_of(scoreboard.daily_scoreboard(folder))
        wh.clear_days("dw_exposure", ["2025-05-02"])
        left = {r[0] for r in wh.read("dw_exposure").select(DAY).distinct().collect()}
        assert left == {"2025-05-01", "2025-05-03", "2025-05-04"}
        assert read_users(spark, Database("ads_two_runs")).columns == ["user_id", "ctime"]
    finally:
        spark.sql("DROP DATABASE ads_two_runs CASCADE")


def test_scoreboard_counts_nothing_where_a_mart_has_no_row(spark):
    wh = Warehouse.fresh(spark, "scores")
    one = lambda table, row: wh.write(spark.createDataFrame([row], TABLE_SCHEMAS[table]), table)
    one("dm_customer_sources", ("a", None, "1", 2, 5, "2025-05-01"))
    one("dm_exposure_sources", ("a", None, "2", 7, 0.5, "2025-05-01"))
    one("dm_register_users", ("1", "b", "x", 3, "2025-05-01"))
    assert rows_of(scoreboard.daily_scoreboard(wh)) == [("2025-05-01", "a", None, 5, 7, 0, 0), ("2025-05-01", "b", "x", 0, 0, 0, 3)]


def test_erasure_equals_a_build_without_the_erased_rows(spark, tables):
    named = {"register_user": "u-none"}
    extra = [(None, "06", "d1", "1", "s", "c", json.dumps({"user_register": " U000000000001 "}), 5, "2025-05-02"),
             ("only-day", "06", "d1", "1", "s", "c", json.dumps({"user_register": "u000000000001"}), 5, "2025-05-09"),
             ("only-day", "03", "d1", "1", "s", "c", "{}", 4, "2025-05-09"),
             (None, "06", "d1", "1", "s", "c", json.dumps(named), 5, "2025-05-02")]
    days = DayRange.of("2025-05-01", "2025-05-10")
    log = read_session_log(spark, tables, days).union(spark.createDataFrame(extra, LOG_SCHEMA)).checkpoint()
    accounts = [r.user_id for r in detail.dw_register(log).where("user_id is not null").select("user_id").distinct().orderBy("user_id").collect()]
    requests = ["u000000000001", *accounts[::3]]
    asked = {a.strip(" ").lower() for a in requests}
    registered = detail.dw_register(log).where(F.lower(F.trim("user_id")).isin(*asked))
    sessions = [r[0] for r in registered.select("release_session").distinct().collect() if r[0]]
    gone = F.coalesce(F.col("release_session").isin(*sessions), F.lit(False)) | F.coalesce(F.col("exts").contains(" U000000000001 "), F.lit(False))

    wh, clean = Warehouse.fresh(spark, "erased"), Warehouse.fresh(spark, "clean")
    wh.write(log, SESSION_LOG, schema=LOG_SCHEMA)
    layers.run_backfill(spark, tables, wh, days, 2025, log=log)
    layers.run_backfill(spark, tables, clean, days, 2025, log=log.where(~gone))
    before = {t: wh.read(t).count() for t in TABLE_SCHEMAS}
    request_rows = spark.createDataFrame([(r,) for r in [*requests, None]], "user_id string")
    report = erasure.erase_accounts(spark, tables, wh, request_rows).collect()
    assert contents(wh) == contents(clean)
    assert rows_of(wh.read(SESSION_LOG)) == rows_of(log.where(~gone))
    by_day = {(r.table_name, r[DAY]): (r.rows_before, r.rows_after) for r in report}
    assert by_day[(SESSION_LOG, "2025-05-09")][1] == log.where(~gone & (F.col(DAY) == "2025-05-09")).count()
    assert sum(b for (t, _), (b, _a) in by_day.items() if t == "dw_customer") == before["dw_customer"]

    written = lambda: rows_of(wh.read("dw_exposure").select("_metadata.file_path", "_metadata.file_modification_time").distinct())
    files = written()
    assert all(r.rows_before == r.rows_after for r in erasure.erase_accounts(spark, tables, wh, request_rows).collect())
    assert written() == files and contents(wh) == contents(clean)


def customers(spark, *rows):
    """Target-customer rows from (device, type, area, ct, day)."""
    full = [{"device_num": d, "device_type": t, "area_code": a, "ct": ct, DAY: day} for d, t, a, ct, day in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in DW_CUSTOMER_SCHEMA.fieldNames()) for r in full], DW_CUSTOMER_SCHEMA)


def test_device_history_by_hand_and_day_by_day(spark):
    days = [[("d", "1", "11", 5, "2025-05-01"), ("d", "2", "11", 4, "2025-05-01"), ("d", "9", "11", None, "2025-05-01"), ("e", "1", "22", 1, "2025-05-01")],
            [("d", "1", "11", 9, "2025-05-02"), ("e", None, "22", 1, "2025-05-02"), (None, "1", "22", 1, "2025-05-02")],
            [("d", "1", "12", 20, "2025-05-04"), ("d", "1", "13", 20, "2025-05-04"), ("d", "1", "13", 20, "2025-05-04")],
            [("d", "1", "11", 30, "2025-05-05"), ("e", "1", "22", 1, "2025-05-05")]]
    want = [("d", "1", "11", "2025-05-01", "2025-05-04"), ("d", "1", "11", "2025-05-05", None),
            ("d", "1", "13", "2025-05-04", "2025-05-05"), ("e", "1", "22", "2025-05-01", None)]
    once, daily = Warehouse.fresh(spark, "history-once"), Warehouse.fresh(spark, "history-daily")
    device_history.extend_device_history(once, customers(spark, *sum(days, [])))
    assert rows_of(device_history.read_device_history(once)) == want
    for day in [*days, days[-1]]:
        device_history.extend_device_history(daily, customers(spark, *day))
    assert rows_of(device_history.read_device_history(daily)) == want


def test_upsert_keeps_stored_rows_that_nothing_replaces(spark):
    def row(session, ct, area="a"):
        values = {"release_session": session, "release_status": "01", "ct": ct, "area_code": area, DAY: "2025-05-01"}
        return tuple(values.get(f) for f in DW_CUSTOMER_SCHEMA.fieldNames())

    wh = Warehouse.fresh(spark, "upsert")
    wh.write(spark.createDataFrame([row("A", 1), row("A", 2), row("B", 3), row("B", 4), row(None, 5)], DW_CUSTOMER_SCHEMA), "dw_customer")
    for _ in range(2):
        merges.upsert_customer_rows(wh, spark.createDataFrame([row("B", 9), row("B", 8), row(None, 5), row(None, 6)], DW_CUSTOMER_SCHEMA))
        stored = [(r.release_session, r.ct) for r in wh.read("dw_customer").collect()]
        assert sorted(stored, key=repr) == [("A", 1), ("A", 2), ("B", 9), (None, 5), (None, 6)]


def test_no_text_passes_for_an_object_by_bringing_its_own_end(spark):
    texts = ['{"aid":"a1"},{"__end":"1"}]', '{"aid":"a1"}', '{"aid":"a1"},{}', '{"aid":"a1"}]', "[]"]
    rows = spark.createDataFrame([(t,) for t in texts], "exts string")
    assert [r.ok for r in rows.select(payload_is_object("exts").alias("ok")).collect()] == [False, True, False, False, False]
    assert [r.aid for r in payload_columns(rows, ["aid"]).collect()] == [None, "a1", None, None, None]
