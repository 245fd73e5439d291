"""Rows move between tasks only where a result needs it."""

import pytest

from adfunnel.operators import marts, quality
from adfunnel.plans import differences, erasure, layers
from adfunnel.schema import DM_CLICK_CUBE_SCHEMA, DW_CUSTOMER_SCHEMA, DW_STAGE_SCHEMA, LOG_SCHEMA
from adfunnel.operators.detail import customer_profile
from adfunnel.sources.days import DayRange
from adfunnel.sources.warehouse import Warehouse

DAYS = DayRange.of("2025-05-01", "2025-05-03")


def _log(spark, days=("2025-05-01", "2025-05-02")):
    return spark.createDataFrame([(f"s{i}", "03", f"d{i}", "1", "a", "b", "{}", i, day) for i, day in enumerate(days)], LOG_SCHEMA)


def _plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch):
    """Plans of the rows that warehouses write."""
    plans, write = [], Warehouse._replace_days

    def noted(self, rows, table, schema):
        plans.append(_plan(rows))
        write(self, rows, table, schema)

    monkeypatch.setattr(Warehouse, "_replace_days", noted)
    return plans


def test_detail_rows_are_written_where_they_are_read(spark, written):
    wh = Warehouse.fresh(spark)
    layers.load_detail_from(_log(spark), wh, "dw_exposure", DAYS)
    assert wh.read("dw_exposure").count() == 2 and "Exchange" not in written[0]


def test_empty_days_are_cleared_without_computing_rows_again(spark):
    wh, computed = Warehouse.fresh(spark), spark.sparkContext.accumulator(0)
    rows = _log(spark)
    wh.write(rows, "log", DAYS, schema=LOG_SCHEMA)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    wh.write(rows.where("bdp_day = '2025-05-02'").mapInArrow(count, LOG_SCHEMA), "log", DAYS, schema=LOG_SCHEMA, clear_empty_days=True)
    assert [r.bdp_day for r in wh.read("log", schema=LOG_SCHEMA).collect()] == ["2025-05-02"] and computed.value == 1
    wh.write(spark.createDataFrame([], LOG_SCHEMA), "log", DAYS, schema=LOG_SCHEMA, clear_empty_days=True)
    assert not wh.read("log", schema=LOG_SCHEMA).count()


def test_customer_rows_move_once_for_a_mart(spark):
    customers = customer_profile(spark.createDataFrame(_log(spark).rdd.map(lambda r: tuple([None] * 18)), DW_CUSTOMER_SCHEMA))
    stages = spark.createDataFrame(_log(spark).rdd.map(lambda r: tuple([None] * 8)), DW_STAGE_SCHEMA)
    assert _plan(marts.customer_cube(customers)).count("Exchange") == 1
    for mart in (marts.exposure_cube, marts.click_cube):  # stage rows, customer rows, groups
        assert _plan(mart(stages, customers)).count("Exchange") == 3


def test_log_rows_are_dealt_out_before_copies_are_dropped(spark):
    read = _plan(quality.dedup_log(_log(spark))).rpartition("Exchange")[2]
    assert "Aggregate" not in read


def test_rows_stay_where_they_are_when_few_sessions_are_erased(spark):
    sessions, few = erasure._sendable(spark.createDataFrame([("s0", True)], "release_session string, by_session boolean").checkpoint())
    marked = erasure._without(_log(spark), sessions, None)
    assert few and "Exchange hashpartitioning" not in _plan(marked)
    assert {r.release_session: r.erased for r in marked.collect()} == {"s0": True, "s1": False}


def test_days_that_differ_between_builds_are_found(spark):
    """Also when a value only moves to another column, or a row is repeated."""
    same, moved, repeated = "2025-05-01", "2025-05-02", "2025-05-03"
    old, new = Warehouse.fresh(spark, "old"), Warehouse.fresh(spark, "new")
    for wh, rows in ((old, [("a", None, "1", "x", 1, same), ("a", None, "1", "x", 1, moved), ("a", "b", "1", "x", 1, repeated)]),
                     (new, [("a", None, "1", "x", 1, same), (None, "a", "1", "x", 1, moved), *[("a", "b", "1", "x", 1, repeated)] * 2])):
        wh.write(spark.createDataFrame(rows, DM_CLICK_CUBE_SCHEMA), "dm_click_cube")
    found = differences._changed_days(old, new, "dm_click_cube")
    assert sorted(r.bdp_day for r in found.collect()) == [moved, repeated]
