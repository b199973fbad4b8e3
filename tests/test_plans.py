"""Physical plans: pushdown, no Python on the load path, no cartesian products."""

from layerline.feedback import specs
from layerline.plans.incremental import prepare_batch
from layerline.session import prepare


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_interval_filter_reaches_the_parquet_scan(spark, sf001):
    prepare(spark)
    src = specs.read_raw(spark, sf001, "survey_responses")
    plan = _plan(prepare_batch(src, specs.RESPONSES, specs.LOAD_1, filtered=True))
    assert "PushedFilters" in plan and "modified_ts" in plan.split("PushedFilters")[1][:600]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_loads_read_only_the_columns_they_need(spark, sf001):
    prepare(spark)
    src = specs.read_raw(spark, sf001, "survey_responses")
    plan = _plan(prepare_batch(src, specs.RESPONSES, specs.LOAD_1, filtered=True))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "tags" not in schema and "geo" not in schema and "duration_seconds" not in schema
