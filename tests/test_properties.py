"""Property tests of the incremental load against a dictionary model."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from layerline.context import LoadSpec, RunContext
from layerline.plans.incremental import load_table
from tests.helpers import fresh_table

SPEC = LoadSpec(key_cols=("k",), data_cols=("v", "file_name"), order_by=("modified_ts", "created_ts", "file_name"))
SCHEMA = "k string, v string, file_name string, created_ts timestamp, modified_ts timestamp"

row = st.tuples(st.sampled_from(["a", "b", "c", "d", None]), st.sampled_from(["x", "y", None]),
                st.sampled_from(["f1", "f2"]), st.integers(0, 3))


def _ctx(day: int) -> RunContext:
    start = dt.date(2024, 1, 1) + dt.timedelta(days=day)
    run = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    return RunContext(run, start.isoformat(), (start + dt.timedelta(days=1)).isoformat(), f"r{day}", f"a{day}")


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(row, max_size=5), min_size=1, max_size=3))
def test_state_matches_model_and_reruns_are_no_ops(spark, batches):
    table = fresh_table(spark, "prop")
    table.create_empty(spark, "k string, v string, file_name string, tech_key_hash string, "
                              "dbt_loaded_at timestamp, data_interval_start string, data_interval_end string, "
                              "job_id string, created_ts timestamp, created_by string, modified_ts timestamp, "
                              "modified_by string")
    model: dict = {}
    for day, batch in enumerate(batches):
        base = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        data = [(k, v, f, base + dt.timedelta(hours=h), base + dt.timedelta(hours=h)) for k, v, f, h in batch]
        src = spark.createDataFrame(data, SCHEMA)
        ctx = _ctx(day)
        load_table(spark, src, table, SPEC, ctx)
        latest: dict = {}
        for k, v, f, h in batch:
            cur = latest.get(k)
            if cur is None or (h, f, v or "") > (cur[2], cur[1], cur[0] or ""):
                latest[k] = (v, f, h)
        for k, (v, f, _) in latest.items():
            if k not in model:
                model[k] = (v, f, ctx.job_id, ctx.actor)
            elif model[k][:2] != (v, f):
                model[k] = (v, f, ctx.job_id, model[k][3])
        state = {r["k"]: (r["v"], r["file_name"], r["job_id"], r["created_by"]) for r in table.read(spark).collect()}
        assert state == model
        assert table.read(spark).count() == len(model)
        again = load_table(spark, src, table, SPEC, ctx.with_run(job_id="again"))
        assert not again.written
