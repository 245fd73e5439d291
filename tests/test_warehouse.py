"""Writing day partitions: replace only written days, match by name, bound files, clear, restart."""

import pytest
from pyspark.sql import functions as F

from adfunnel.operators import detail
from adfunnel.plans import differences, layers, maintenance, merges
from adfunnel.schema import DW_STAGE_SCHEMA
from adfunnel.sources.days import DayRange
from adfunnel.sources.inputs import read_session_log
from adfunnel.sources.warehouse import Warehouse

from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def counts(df):
    return {r[0]: r[1] for r in df.groupBy("bdp_day").count().collect()}


def contents(wh):
    """Every row of every table."""
    return {t: sorted(map(tuple, wh.read(t).collect()), key=repr) for t in layers.ALL_TABLES}


def test_overwrite_replaces_only_written_days_and_matches_names(spark, tables):
    wh = Warehouse.fresh(spark, "test-overwrite")
    log = read_session_log(spark, tables)
    exposure, click = detail.dw_exposure(log), detail.dw_click(log)
    wh.write(exposure, "dw_exposure")
    two = click.where(F.col("bdp_day").isin("2025-05-10", "2025-05-11"))
    wh.write(two.select(*reversed(two.columns)), "dw_exposure", schema=DW_STAGE_SCHEMA)
    got = wh.read("dw_exposure")
    assert got.columns == DW_STAGE_SCHEMA.fieldNames()
    by_stage = {(r.bdp_day, r.release_status): r["count"] for r in got.groupBy("bdp_day", "release_status").count().collect()}
    want_exp, want_click = counts(exposure), counts(two)
    for day, n in want_exp.items():
        if day in ("2025-05-10", "2025-05-11"):
            assert (day, "03") not in by_stage
        else:
            assert by_stage[(day, "03")] == n
    for day, n in want_click.items():
        assert by_stage[(day, "04")] == n


def test_click_load_leaves_exposures_untouched(spark, tables):
    wh = Warehouse.fresh(spark, "test-click")
    layers.load_detail(spark, tables, wh, "dw_exposure", None)
    before = sorted(map(tuple, wh.read("dw_exposure").collect()), key=repr)
    layers.dw_click_load(spark, tables, wh)
    assert sorted(map(tuple, wh.read("dw_exposure").collect()), key=repr) == before
    assert wh.read("dw_click").where(F.col("release_status") != "04").count() == 0


def test_rerun_is_idempotent_and_keeps_other_days(spark, tables):
    wh = Warehouse.fresh(spark, "test-rerun")
    layers.dw_exposure_load(spark, tables, wh)
    full = counts(wh.read("dw_exposure"))
    layers.dw_exposure_load(spark, tables, wh, begin="2025-05-03", end="2025-05-05")
    layers.dw_exposure_load(spark, tables, wh, begin="2025-05-03", end="2025-05-05")
    assert counts(wh.read("dw_exposure")) == full


def test_multi_day_run_equals_single_days(spark, tables):
    a, b = Warehouse.fresh(spark, "test-multi"), Warehouse.fresh(spark, "test-single")
    layers.dm_customer_cube(spark, tables, a, begin="2025-05-01", end="2025-05-04")
    for day in ["2025-05-01", "2025-05-02", "2025-05-03"]:
        layers.dm_customer_cube(spark, tables, b, begin=day, end=day)
    rows = lambda wh: sorted(map(tuple, wh.read("dm_customer_cube").collect()), key=repr)
    assert rows(a) == rows(b)


def test_reversed_or_invalid_ranges_fail(spark, tables):
    with pytest.raises(ValueError):
        layers.dw_click_load(spark, tables, begin="2025-05-09", end="2025-05-01")
    with pytest.raises(ValueError):
        layers.dw_click_load(spark, tables, begin="2025-5-1", end="2025-05-09")


def test_at_most_four_files_per_day(spark, tables):
    report = maintenance.balanced_day_files(spark, tables).collect()
    assert report and all(1 <= r.files <= 4 for r in report)
    log = read_session_log(spark, tables)
    assert {r.bdp_day: r.rows for r in report} == counts(detail.dw_exposure(log))


def test_clearing_empty_days_is_opt_in(spark, tables):
    days = DayRange.of("2025-05-05", "2025-05-08")
    log = read_session_log(spark, tables, days).where(F.col("bdp_day") != "2025-05-06")
    for clear in (False, True):
        wh = Warehouse.fresh(spark, "test-clear")
        layers.load_detail(spark, tables, wh, "dw_click", None)
        layers.load_detail_from(log, wh, "dw_click", days, clear_empty_days=clear)
        assert ("2025-05-06" in counts(wh.read("dw_click"))) is (not clear)


def test_restart_skips_finished_tables_and_matches_a_clean_run(spark, tables, monkeypatch):
    days = DayRange.of("2025-05-01", "2025-05-03")
    wh = Warehouse.fresh(spark, "test-restart")
    real_build = layers.build_mart

    def failing_build(spark_, tables_dir, wh_, table, days_):
        if table == "dm_click_cube":
            raise RuntimeError("stopped while writing the click mart")
        real_build(spark_, tables_dir, wh_, table, days_)

    monkeypatch.setattr(layers, "build_mart", failing_build)
    with pytest.raises(RuntimeError):
        layers.run_backfill(spark, tables, wh, days, run_id="may")
    monkeypatch.setattr(layers, "build_mart", real_build)
    written = []
    layers.run_backfill(spark, tables, wh, days, after_table=written.append, run_id="may")
    assert written == ["dm_click_cube"]
    clean = Warehouse.fresh(spark, "test-clean")
    layers.run_backfill(spark, tables, clean, days)
    report = contents
    assert report(wh) == report(clean)
    again = []
    layers.run_backfill(spark, tables, wh, days, after_table=again.append, run_id="may")
    assert sorted(again) == sorted(layers.ALL_TABLES) and report(wh) == report(clean)


def test_mart_laws_hold(spark, tables):
    rows = maintenance.mart_invariant_check(spark, tables).collect()
    assert rows and all(r.ok for r in rows)
    assert {r.check_name for r in rows} == {"customer_count_order", "customer_cube_sum", "exposure_cube_sum",
                                           "exposure_rate_range", "register_positive"}


def test_a_broken_mart_law_fails_the_check(spark, tables, monkeypatch):
    real = layers.mart_rows

    def doubled(spark_, tables_dir, wh, table, days):
        rows = real(spark_, tables_dir, wh, table, days)
        return rows.withColumn("total_count", F.col("total_count") * 2) if table == "dm_customer_cube" else rows

    monkeypatch.setattr(layers, "mart_rows", doubled)
    with pytest.raises(maintenance.MartCheckFailed, match="customer_cube_sum"):
        maintenance.mart_invariant_check(spark, tables)


def test_upsert_keeps_one_row_per_session_and_stage(spark, tables):
    wh = Warehouse.fresh(spark, "test-upsert")
    log = read_session_log(spark, tables)
    first = merges.dw_customer_upsert(spark, tables, wh, begin="2025-05-01", end="2025-05-10")
    assert first.count() > 0
    out = merges.dw_customer_upsert(spark, tables, wh)
    customers = detail.stage_rows(log, "01")
    keyed = customers.where(F.col("release_session").isNotNull()).select("release_session").distinct().count()
    unkeyed = customers.where(F.col("release_session").isNull()).count()
    assert out.count() == keyed + unkeyed
    assert out.groupBy("release_session", "release_status").count().where("count > 1 and release_session is not null").count() == 0


def test_late_rows_merge_equals_a_full_rebuild(spark, tables):
    from adfunnel.functions.clock import utc_date
    log = read_session_log(spark, tables)
    late = F.col("ct").isNotNull() & (F.to_date("bdp_day") > utc_date("ct"))
    wh = Warehouse.fresh(spark, "test-late")
    layers.run_backfill(spark, tables, wh, None, log=log.where(~late | late.isNull()))
    refreshed = merges.merge_late_rows(spark, tables, wh, log.where(late))
    assert refreshed.days()
    full = Warehouse.fresh(spark, "test-full")
    layers.run_backfill(spark, tables, full, None)
    assert contents(wh) == contents(full)


def test_a_run_without_an_id_reads_the_log_as_it_is_now(spark, tables, monkeypatch):
    days = DayRange.of("2025-05-01", "2025-05-02")
    wh = Warehouse.fresh(spark, "test-rebuild")
    log = read_session_log(spark, tables)
    monkeypatch.setattr(layers, "build_mart", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        layers.run_backfill(spark, tables, wh, days, log=log.where("release_status != '03'"))
    monkeypatch.undo()
    layers.run_backfill(spark, tables, wh, days)
    assert counts(wh.read("dw_exposure")) == counts(detail.dw_exposure(read_session_log(spark, tables, days)))


def test_upsert_empties_days_that_lose_their_rows_and_adds_nothing_twice(spark, tables):
    wh = Warehouse.fresh(spark, "test-moved")
    rows = detail.dw_customer(read_session_log(spark, tables))
    one = rows.limit(1)
    moved = one.withColumn("release_session", F.lit("s1")).withColumn("bdp_day", F.lit("2025-05-03"))
    other = one.withColumn("release_session", F.lit(None).cast("string")).withColumn("bdp_day", F.lit("2025-05-09"))
    wh.write(moved.unionByName(other), "dw_customer")
    again = moved.withColumn("bdp_day", F.lit("2025-05-04")).unionByName(other)
    for _ in range(2):
        merges.upsert_customer_rows(wh, again)
        assert counts(wh.read("dw_customer")) == {"2025-05-04": 1, "2025-05-09": 1}


def test_differences_between_two_builds_of_the_marts(spark, tables):
    days = DayRange.of("2025-05-01", "2025-05-04")
    log = read_session_log(spark, tables, days)
    old, new = Warehouse.fresh(spark, "test-old"), Warehouse.fresh(spark, "test-new")
    layers.run_backfill(spark, tables, old, days, log=log)
    layers.run_backfill(spark, tables, new, days, log=log.where("bdp_day != '2025-05-02' or release_status != '01'"))
    found = differences.mart_day_diff(old, new).collect()
    assert {r.bdp_day for r in found} == {"2025-05-02"} and all(r.new_value is None for r in found)
    lost = sum(r.old_value for r in found if (r.mart, r.measure) == ("dm_customer_sources", "total_count"))
    assert lost == log.where("bdp_day = '2025-05-02' and release_status = '01'").count()
    swapped = differences.mart_day_diff(new, old).select("mart", "measure", "old_value", "new_value").collect()
    assert sorted((r.mart, r.measure, r.new_value) for r in swapped) == sorted((r.mart, r.measure, r.old_value) for r in found)
    assert differences.mart_day_diff(old, old).isEmpty()
