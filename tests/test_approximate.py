"""Approximate aggregates against exact answers within their stated error."""

import math

from layerline.feedback import reports
from tests import oracle


def test_distinct_respondents_within_tolerance(spark, sf01):
    got = {r["day"]: r["respondents"] for r in reports.approx_distinct_respondents(spark, sf01).collect()}
    exact = dict(oracle.duck(sf01).execute(
        "SELECT CAST(recorded_ts AS DATE), count(DISTINCT contact_id) FROM survey_responses GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (2 if n < 40 else 0.05 * n), (day, got[day], n)


def test_duration_quantiles_within_rank_tolerance(spark, sf01):
    got = {r["survey_id"]: r for r in reports.approx_duration_quantiles(spark, sf01).collect()}
    values = {}
    con = oracle.duck(sf01)
    rows = con.execute(
        "SELECT survey_id, duration_seconds FROM (SELECT * FROM survey_responses QUALIFY row_number() OVER "
        "(PARTITION BY response_id ORDER BY modified_ts DESC NULLS LAST, created_ts DESC NULLS LAST, "
        "file_name DESC NULLS LAST) = 1) WHERE duration_seconds > 0").fetchall()
    for s, d in rows:
        values.setdefault(s, []).append(d)
    assert set(got) == set(values)
    for s, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[s]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[s][col]
            nearest = vals[max(0, math.ceil(q * n) - 1)]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            rank_ok = lo - 0.01 * n <= q * n <= hi + 0.01 * n
            assert rank_ok or abs(v - nearest) <= 0.1 * abs(nearest), (s, col, v, nearest)
