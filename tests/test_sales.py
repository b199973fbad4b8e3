"""Order-entry jobs against DuckDB over the same tables."""

from layerline.sales import jobs
from tests import oracle

LINEITEM_COLS = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice",
                 "l_discount", "l_tax", "l_returnflag", "l_linestatus"]


def test_lineitem_state_is_latest_version_per_key(spark, sf001):
    state = jobs.lineitem_two_loads(spark, sf001)
    oracle.assert_same(state.select(*LINEITEM_COLS), oracle.duck(sf001), jobs.LINEITEM_LATEST_BEFORE_1997_SQL)
    assert state.select("tech_key_hash").distinct().count() == state.count()


def test_lineitem_rerun_changes_nothing(spark, sf001):
    state = jobs.lineitem_rerun_no_change(spark, sf001)
    assert state.where("job_id = 'li_1b' OR modified_by = 'loader_c'").count() == 0


def test_events_backfill_ends_at_latest_events(spark, sf001):
    state = jobs.events_backfill_days(spark, sf001)
    oracle.assert_same(state.select("user_id", "event_type", "value", "props", "event_id"), oracle.duck(sf001),
                       jobs.EVENTS_LATEST_SQL)


def test_orders_checks(spark, sf001):
    oracle.assert_same(jobs.orders_check_results(spark, sf001), oracle.duck(sf001), jobs.ORDERS_CHECK_RESULTS_SQL)
