"""Two loads of the TPC-H style customer table, built from the table itself.

Load 0 reads customers whose key is not a multiple of 10.  Load 1's source
changes rows by the last digit of the key: new rows (0), a changed segment
(1), a new file only (2), removed rows (3), a change stamped on the exclusive
end (4), a NULL name (5), and unchanged rows (6-9).
"""

from pyspark.sql import functions as F

from layerline.context import LoadSpec, RunContext
from layerline.plans.incremental import load_table
from tests.helpers import fresh_table, ts

SPEC = LoadSpec(key_cols=("c_custkey",), data_cols=("c_name", "c_acctbal", "c_mktsegment", "file_name"),
                order_by=(), casts=(("c_acctbal", "decimal(18,2)"),))
RUN0 = RunContext(ts(2024, 1, 1, 6), "2023-12-31", "2024-01-01", "run_0", "loader_a")
RUN1 = RunContext(ts(2024, 1, 3, 6), "2024-01-02", "2024-01-03", "run_1", "loader_b")


def _sources(spark, data_dir):
    customer = spark.read.parquet(f"{data_dir}/customer.parquet")
    m = F.col("c_custkey") % 10
    old = F.lit("2023-12-31 12:00:00").cast("timestamp")
    load0 = customer.where(m != 0).withColumns(
        {"file_name": F.lit("customer_0.csv"), "created_ts": old, "modified_ts": old})
    noon = F.lit("2024-01-02 12:00:00").cast("timestamp")
    load1 = customer.where(m != 3).withColumns({
        "c_mktsegment": F.when(m.isin(1, 4), F.lit("MOVED")).otherwise(F.col("c_mktsegment")),
        "c_name": F.when(m == 5, F.lit(None).cast("string")).otherwise(F.col("c_name")),
        "file_name": F.when(m.isin(0, 2), F.lit("customer_1.csv")).otherwise(F.lit("customer_0.csv")),
        "created_ts": F.when(m == 0, F.lit("2024-01-02 00:00:00").cast("timestamp")).otherwise(old),
        "modified_ts": F.when(m == 0, F.lit(None).cast("timestamp"))
        .when(m == 4, F.lit("2024-01-03 00:00:00").cast("timestamp")).otherwise(noon),
    })
    return load0, load1


def test_two_loads_of_customer(spark, sf001):
    load0, load1 = _sources(spark, sf001)
    table = fresh_table(spark, "customer")
    first = load_table(spark, load0, table, SPEC, RUN0)
    assert first.inserted == 135
    second = load_table(spark, load1, table, SPEC, RUN1)
    assert (second.inserted, second.updated) == (15, 45)
    state = table.read(spark)
    assert state.count() == 150
    assert state.select("tech_key_hash").distinct().count() == 150
    by_job = {r["job_id"]: r["count"] for r in state.groupBy("job_id").count().collect()}
    assert by_job == {"run_0": 90, "run_1": 60}
    updated = state.where((F.col("job_id") == "run_1") & (F.col("c_custkey") % 10 != 0))
    assert {(r["created_by"], r["modified_by"]) for r in updated.collect()} == {("loader_a", "loader_b")}
    assert "data_hash" not in state.columns
    rerun = load_table(spark, load1, table, SPEC, RUN1.with_run(job_id="run_1b", actor="loader_c"))
    assert (rerun.inserted, rerun.updated, rerun.written) == (0, 0, False)
