"""Streaming jobs end equal to their batch counterparts, across restarts."""

import time
import uuid

import pytest
from pyspark.sql import functions as F

from adfunnel.operators import detail, marts, quality
from adfunnel.schema import LOG_COLUMNS, LOG_SCHEMA
from adfunnel.sources.inputs import read_session_log, read_users
from adfunnel.sources.warehouse import shared_scratch_dir
from adfunnel.plans import layers
from adfunnel.sources.warehouse import Warehouse
from adfunnel.streaming import jobs, labels
from adfunnel.streaming.marts import PublishedMarts, mart_versions_stream
from adfunnel.streaming.versions import latest_version, read_latest, write_version

from tests.conftest import canonical, data_dir


@pytest.fixture(scope="module")
def landed(spark):
    tables = data_dir("sf0.001")
    root = f"{shared_scratch_dir(spark)}/adfunnel-stream-tests-{uuid.uuid4().hex[:8]}"
    log = read_session_log(spark, tables)
    log.repartition(6).write.parquet(f"{root}/landing")
    return {"root": root, "landing": f"{root}/landing", "log": log, "tables": tables}


def same(a, b):
    return canonical(map(tuple, a.collect())) == canonical(map(tuple, b.collect()))


def paths(landed, name):
    return f"{landed['root']}/{name}/out", f"{landed['root']}/{name}/ckpt"


def test_stage_counts(spark, landed):
    out, ckpt = paths(landed, "counts")
    jobs.run_until_caught_up(jobs.stage_counts_stream(spark, landed["landing"], out, ckpt, 2))
    want = landed["log"].groupBy("bdp_day", "release_status").agg(F.count(F.lit(1)).alias("rows"))
    assert same(read_latest(spark, out, jobs.STAGE_COUNTS), want)


def test_exposure_append_equals_batch_load(spark, landed):
    out, ckpt = paths(landed, "exposure")
    jobs.run_until_caught_up(jobs.exposure_detail_stream(spark, landed["landing"], out, ckpt, 2))
    jobs.run_until_caught_up(jobs.exposure_detail_stream(spark, landed["landing"], out, ckpt, 2))
    assert same(jobs.read_appended(spark, out, jobs.EXPOSURE_SCHEMA), detail.dw_exposure(landed["log"]))


def test_customer_stream_restart_is_exactly_once(spark, landed):
    out, ckpt = paths(landed, "customer")
    query = jobs.customer_detail_stream(spark, landed["landing"], out, ckpt, 1).trigger(
        processingTime="1 second").start()
    while not any(p.get("batchId", -1) >= 0 for p in query.recentProgress):
        time.sleep(0.2)
    query.stop()
    first = jobs.read_appended(spark, out, jobs.CUSTOMER_SCHEMA).count()
    jobs.run_until_caught_up(jobs.customer_detail_stream(spark, landed["landing"], out, ckpt, 1))
    want = detail.dw_customer(landed["log"])
    assert first <= want.count()
    assert same(jobs.read_appended(spark, out, jobs.CUSTOMER_SCHEMA), want)


def test_dedup_stream_emits_each_distinct_row_once(spark, landed):
    out, ckpt = paths(landed, "dedup")
    jobs.run_until_caught_up(jobs.dedup_stream(spark, landed["landing"], out, ckpt, 2))
    got = jobs.read_appended(spark, out, LOG_SCHEMA).select(*LOG_COLUMNS)
    assert same(got, quality.dedup_log(landed["log"]))


def test_dedup_stream_keeps_32_bytes_of_each_row(spark, landed):
    out, ckpt = paths(landed, "dedup-state")
    jobs.run_until_caught_up(jobs.dedup_stream(spark, landed["landing"], out, ckpt))
    digest = F.col("key.row_digest")
    sizes = spark.read.format("statestore").load(ckpt).select(F.typeof(digest), F.octet_length(digest)).distinct()
    assert [tuple(r) for r in sizes.collect()] == [("binary", 32)]


def test_register_users_stream_equals_the_mart(spark, landed):
    out, ckpt = paths(landed, "register")
    users = read_users(spark, landed["tables"])
    jobs.run_until_caught_up(jobs.register_users_stream(spark, landed["landing"], users, out, ckpt, 2))
    want = marts.register_users(detail.dw_register(landed["log"]), users)
    got = read_latest(spark, out, jobs.REGISTER_USERS)
    assert same(got, want)


def test_hourly_exposures_count_late_rows(spark, landed):
    out, ckpt = paths(landed, "hourly")
    jobs.run_until_caught_up(jobs.hourly_exposures_stream(spark, landed["landing"], out, ckpt, 2))
    got = read_latest(spark, out, jobs.HOURLY_EXPOSURES).agg(F.sum("exposures")).first()[0]
    want = landed["log"].where((F.col("release_status") == "03") & F.col("ct").isNotNull()).count()
    assert got == want


HOUR = 3_600_000


def land(spark, folder, *rows):
    """A file of made-up log rows from (session, stage, ct, source)."""
    full = [(session, stage, "d", "1", source, "c", "{}", ct, "2025-05-01") for session, stage, ct, source in rows]
    spark.createDataFrame(full, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def test_watermark_finalises_windows_and_drops_what_comes_after(spark, landed):
    out, ckpt = paths(landed, "watermark")
    source = f"{landed['root']}/watermark/in"
    land(spark, source, ("a", "03", 10, "x"), ("b", "03", 20, "x"), ("c", "03", HOUR + 5, "y"), ("c", "04", 30, "x"))
    land(spark, source, ("d", "03", 40, "x"), ("e", "03", 6 * HOUR, "x"))  # the first hour is still open
    land(spark, source, ("g", "03", 12 * HOUR, "z"))
    land(spark, source, ("f", "03", 50, "x"), ("g", "03", 12 * HOUR, "z"))  # now it is closed
    land(spark, source, ("h", "03", 13 * HOUR, "z"))
    jobs.run_until_caught_up(jobs.hourly_watermarked_stream(spark, source, out, ckpt, "2 hours", 1))
    got = {tuple(r) for r in spark.read.schema(jobs.HOURLY_EXPOSURES).parquet(out).collect()}
    assert got == {(0, "x", 3), (HOUR, "y", 1), (6 * HOUR, "x", 1)}


def test_clicks_label_exposures_in_any_order_and_across_restarts(spark, landed):
    root = f"{landed['root']}/labels"
    source, window = f"{root}/in", labels.CLICK_WINDOW_MS

    def run():
        for stream in labels.labelled_exposure_streams(spark, source, root, 1):
            jobs.run_until_caught_up(stream)
        return sorted(((r.release_session, r.ct, r.clicked, r.click_ct) for r in labels.read_labelled_exposures(spark, root).collect()), key=repr)

    land(spark, source, ("early", "04", 500, "s"), ("a", "03", 1000, "s"), ("a", "03", 1000, "s"), (None, "03", 5, "s"), (None, "04", 5, "s"))
    first = run()
    assert first == sorted([("a", 1000, False, None), ("a", 1000, False, None), (None, 5, False, None)], key=repr)
    land(spark, source, ("early", "03", 400, "s"), ("early", "03", 501, "s"), ("a", "04", 1000 + window, "s"), ("a", "04", 999, "s"))
    land(spark, source, ("b", "03", 0, "s"), ("b", "04", window + 1, "s"), ("c", "03", None, "s"), ("c", "04", 7, "s"), ("a", "04", 2000, "s"), ("a", "04", 2000, "s"))
    assert run() == run() == sorted([("a", 1000, True, 2000), ("a", 1000, True, 2000), (None, 5, False, None), ("early", 400, True, 500),
                                     ("early", 501, False, None), ("b", 0, False, None), ("c", None, False, None)], key=repr)


def test_published_marts_equal_a_build_at_once_and_never_mix(spark, landed):
    root = f"{landed['root']}/marts-stream"
    stream = lambda: mart_versions_stream(spark, landed["landing"], landed["tables"], root, f"{root}/progress", 2, 2025)
    assert PublishedMarts(spark, root).read("dm_click_cube").count() == 0
    jobs.run_until_caught_up(stream())
    published = PublishedMarts(spark, root)
    clean = Warehouse.fresh(spark, "marts-at-once")
    layers.run_backfill(spark, landed["tables"], clean, None, 2025)
    for mart in layers.MART_TABLES:
        assert same(published.read(mart), clean.read(mart)), mart
    land(spark, landed["landing"] + "-more", ("new", "01", 5, "new source"))
    more = mart_versions_stream(spark, landed["landing"] + "-more", landed["tables"], f"{root}-more", f"{root}-more/progress", 1, 2025)
    jobs.run_until_caught_up(more)
    assert PublishedMarts(spark, f"{root}-more").read("dm_customer_sources").count() == 1
    assert published.version == latest_version(spark, f"{root}/published") == 2


def test_unfinished_versions_are_not_read(spark, landed):
    folder = f"{landed['root']}/versions"
    numbers = lambda: [r.id for r in read_latest(spark, folder, "id long").collect()]
    assert numbers() == []
    write_version(spark.range(1), folder, 0)
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/version=1")
    assert numbers() == [0]
    write_version(spark.range(7, 8), folder, 1)
    assert numbers() == [7]
