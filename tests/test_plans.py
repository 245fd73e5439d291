"""Physical plans: filters reach the scan, no Python UDFs or Cartesian products, no pair blow-up."""

import contextlib
import io

import pytest

from adfunnel.plans import layers, reports
from adfunnel.operators import detail, funnel, joins, marts
from adfunnel.schema import DEVICE_KEY
from adfunnel.sources.inputs import read_session_log, read_users

from tests.conftest import data_dir


def plan_of(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def log(spark):
    return read_session_log(spark, data_dir("sf0.01"))


def test_marts_have_no_python_and_no_cartesian_product(spark, log):
    profile = detail.customer_profile(detail.dw_customer(log))
    for df in [marts.exposure_cube(detail.dw_exposure(log), profile),
               marts.click_cube(detail.dw_click(log), profile),
               marts.customer_cube(profile),
               marts.register_users(detail.dw_register(log), read_users(spark, data_dir("sf0.01")))]:
        text = plan_of(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_exposure_marts_join_pre_aggregated_sides(spark, log):
    profile = detail.customer_profile(detail.dw_customer(log))
    text = plan_of(marts.exposure_cube(detail.dw_exposure(log), profile))
    # both join inputs are aggregates (m per key, n per key and dimensions), not raw rows
    assert text.count("HashAggregate") >= 4


def test_payload_is_parsed_once_per_row(spark, log):
    text = detail.dw_customer(log)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json") == 1 or text.count("jsontostructs") == 1


def test_stage_sequences_are_sorted_by_hour_before_they_are_joined(spark):
    hour = 3_600_000
    events = [(3 * hour, "02"), (None, "01"), (hour + 5, "06"), (hour + 5, "03"), (30 * hour, "00"), (None, "00"), (hour, "05")]
    log = spark.createDataFrame([("d", "2025-05-01", *e) for e in events],
                                "device_num string, bdp_day string, ct long, release_status string")
    found = funnel.device_stage_sequence(log)
    assert [tuple(r) for r in found.collect()] == [("d", "2025-05-01", ["05", "03", "06", "02", "00", "00", "01"], 7)]
    groups = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert len(groups) == 2


def test_top_k_reports_limit_before_the_shuffle(spark):
    text = plan_of(reports.hot_device_report(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text


def test_a_frequent_device_is_paired_in_several_tasks(spark, log, monkeypatch):
    profile = detail.customer_profile(detail.dw_customer(log))
    exposure = detail.dw_exposure(log)
    whole = joins.join_exposure_customer(exposure, profile)
    want = sorted(map(tuple, whole.collect()), key=repr)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)
    split = joins.join_exposure_customer(exposure, profile)
    assert sorted(map(tuple, split.collect()), key=repr) == want
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    frequent = exposure.where("device_num = '000000000000000'")
    rows = joins._paired(joins.keyed(frequent).select(*DEVICE_KEY, "release_session"),
                         joins.keyed(profile).select(*DEVICE_KEY), "release_session")
    assert rows.select("split").distinct().count() > 1


def test_pairs_are_made_by_several_tasks_for_each_core(spark, log):
    profile = detail.customer_profile(detail.dw_customer(log))
    pairs = joins.join_exposure_customer(detail.dw_exposure(log), profile)
    assert pairs.rdd.getNumPartitions() >= joins.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
