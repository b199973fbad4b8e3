"""Order-entry jobs: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds one Parquet dataset per table (``customer``, ``orders``,
``lineitem``, ``events``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.context import LoadSpec, RunContext
from layerline.operators.checks import check_relationships, check_unique
from layerline.plans.backfill import backfill, daily_contexts
from layerline.plans.incremental import initial_load, load_table
from layerline.plans.results import Check, record_check_results
from layerline.session import prepare, run_folder
from layerline.sources.tables import ChangeTable, PartitionedTable


def _utc(*args) -> _dt.datetime:
    return _dt.datetime(*args, tzinfo=_dt.timezone.utc)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fresh(spark: SparkSession, job: str, namespace: str, name: str) -> PartitionedTable:
    table = PartitionedTable(f"{namespace}.{name}", f"{run_folder(spark, job)}/{namespace}/{name}")
    table.drop_definition(spark)
    return table


# Line items keyed on (order, line number); a version is stamped by its ship date.
LINEITEM = LoadSpec(
    key_cols=("l_orderkey", "l_linenumber"),
    data_cols=("l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount", "l_tax",
               "l_returnflag", "l_linestatus"),
    ts_cols=("l_shipdate",),
    order_by=("l_shipdate",),
    casts=(("l_quantity", "decimal(18,2)"), ("l_extendedprice", "decimal(18,2)"),
           ("l_discount", "decimal(18,2)"), ("l_tax", "decimal(18,2)")),
)
LINEITEM_CUTOFF = "1996-01-01"
LINEITEM_LOAD_0 = RunContext(_utc(1996, 1, 1, 6), "1995-01-01", "1996-01-01", "li_0", "loader_a")
LINEITEM_LOAD_1 = RunContext(_utc(1997, 1, 1, 6), "1996-01-01", "1997-01-01", "li_1", "loader_b")


def _lineitem_loads(spark: SparkSession, data_dir: str, job: str) -> tuple[PartitionedTable, DataFrame]:
    prepare(spark)
    items = _read(spark, data_dir, "lineitem")
    table = _fresh(spark, job, "psa_sales", "lineitem")
    first = items.where(F.col("l_shipdate") < F.lit(LINEITEM_CUTOFF).cast("timestamp_ntz"))
    load_table(spark, first, table, LINEITEM, LINEITEM_LOAD_0)
    load_table(spark, items, table, LINEITEM, LINEITEM_LOAD_1)
    return table, items


def lineitem_two_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated line items: a first load before 1996, then 1996 as an incremental interval."""
    table, _ = _lineitem_loads(spark, data_dir, "lineitem_two_loads")
    return table.snapshot(spark)


def lineitem_rerun_no_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1996 interval loaded again under another job: nothing is written."""
    table, items = _lineitem_loads(spark, data_dir, "lineitem_rerun_no_change")
    load_table(spark, items, table, LINEITEM, LINEITEM_LOAD_1.with_run(job_id="li_1b", actor="loader_c"))
    return table.snapshot(spark)


# Events keyed on (user, event type); the latest event of a key is its current version.
EVENTS = LoadSpec(
    key_cols=("user_id", "event_type"),
    data_cols=("value", "props"),
    extra_cols=("event_id",),
    ts_cols=("ts",),
    order_by=("ts", "event_id"),
    casts=(("value", "decimal(18,2)"),),
)


def events_backfill_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty daily intervals of the event stream, in order, into an existing empty table."""
    prepare(spark)
    events = _read(spark, data_dir, "events")
    root = run_folder(spark, "events_backfill_days")
    table = ChangeTable("psa_events.user_event_state", f"{root}/psa_events/user_event_state")
    table.drop_definition(spark)
    contexts = daily_contexts(_dt.date(2024, 1, 1), _dt.date(2024, 1, 31), "ev_", "backfill")
    table.create_empty(spark, initial_load(events.limit(0), EVENTS, contexts[0]).schema)
    backfill(events, table, EVENTS, contexts, f"{root}/_progress")
    return table.snapshot(spark)


ORDER_STATUSES = ("O", "F", "P")


def orders_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass of checks over orders, results and samples appended to the checks namespace."""
    prepare(spark)
    orders = _read(spark, data_dir, "orders")
    customer = _read(spark, data_dir, "customer")
    price = F.col("o_totalprice")
    checks = [
        Check("orders", "unique_o_orderkey", check_unique(orders, ["o_orderkey"])),
        Check("orders", "not_null_o_custkey", orders.where(F.col("o_custkey").isNull()).select("o_orderkey")),
        Check("orders", "not_null_o_orderdate", orders.where(F.col("o_orderdate").isNull()).select("o_orderkey")),
        Check("orders", "o_totalprice_positive", orders.where(price <= 0).select("o_orderkey", "o_totalprice")),
        Check("orders", "o_orderstatus_set",
              orders.where(~F.col("o_orderstatus").isin(*ORDER_STATUSES)).select("o_orderkey", "o_orderstatus")),
        Check("orders", "customer_exists",
              check_relationships(orders, customer, {"o_custkey": "c_custkey"}).select("o_orderkey", "o_custkey")),
    ]
    ctx = RunContext(_utc(2024, 7, 1, 6), None, None, "chk_orders", "checks")
    root = run_folder(spark, "orders_check_results")
    return record_check_results(spark, checks, ctx, "checks_sales.check_results", "checks_sales.check_samples", root)


# Reference SQL (DuckDB): the lineitem state after both loads, business columns only.
LINEITEM_LATEST_BEFORE_1997_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, CAST(l_quantity AS DECIMAL(18,2)) AS l_quantity,
       CAST(l_extendedprice AS DECIMAL(18,2)) AS l_extendedprice, CAST(l_discount AS DECIMAL(18,2)) AS l_discount,
       CAST(l_tax AS DECIMAL(18,2)) AS l_tax, l_returnflag, l_linestatus
FROM lineitem WHERE l_shipdate < TIMESTAMP '1997-01-01'
QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY l_shipdate DESC,
  l_partkey DESC, l_suppkey DESC, CAST(l_quantity AS DECIMAL(18,2)) DESC, CAST(l_extendedprice AS DECIMAL(18,2)) DESC,
  CAST(l_discount AS DECIMAL(18,2)) DESC, CAST(l_tax AS DECIMAL(18,2)) DESC, l_returnflag DESC, l_linestatus DESC) = 1
"""

# Reference SQL (DuckDB): after a backfill over every day, each key holds its latest event.
EVENTS_LATEST_SQL = """
SELECT user_id, event_type, CAST(value AS DECIMAL(18,2)) AS value, props, event_id
FROM events WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-01-31'
QUALIFY row_number() OVER (PARTITION BY user_id, event_type ORDER BY ts DESC, event_id DESC) = 1
"""

ORDERS_CHECK_RESULTS_SQL = """
WITH c AS (
  SELECT 1 AS o, 'unique_o_orderkey' AS check_name,
         (SELECT count(*) FROM (SELECT o_orderkey FROM orders GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 2, 'not_null_o_custkey', (SELECT count(*) FROM orders WHERE o_custkey IS NULL)
  UNION ALL SELECT 3, 'not_null_o_orderdate', (SELECT count(*) FROM orders WHERE o_orderdate IS NULL)
  UNION ALL SELECT 4, 'o_totalprice_positive', (SELECT count(*) FROM orders WHERE o_totalprice <= 0)
  UNION ALL SELECT 5, 'o_orderstatus_set', (SELECT count(*) FROM orders WHERE o_orderstatus NOT IN ('O', 'F', 'P'))
  UNION ALL SELECT 6, 'customer_exists', (SELECT count(*) FROM orders o WHERE o_custkey IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM customer c WHERE c.c_custkey = o.o_custkey)))
SELECT 'chk_orders' AS job_id, TIMESTAMP '2024-07-01 06:00:00' AS run_ts, 'orders' AS table_name, check_name,
       CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status, CAST(failures AS BIGINT) AS failures
FROM c
"""
