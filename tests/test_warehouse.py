"""Warehouse tables: the answer fact, and periods answered from daily summaries."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from layerline.feedback import warehouse
from layerline.operators.summaries import by_period, daily_summaries
from layerline.session import run_folder
from layerline.sources.bucketed import write_bucketed
from tests import oracle


def test_answer_fact_matches_reference_sql(spark, sf001):
    oracle.assert_same(warehouse.answer_fact_with_labels(spark, sf001), oracle.duck(sf001), warehouse.ANSWER_FACT_WITH_LABELS_SQL)


def test_large_tables_join_without_an_exchange(spark):
    root = run_folder(spark, "test-bucketed")
    rows = spark.range(1000).selectExpr("cast(id % 100 as string) AS k", "id AS v")
    a = write_bucketed(rows, "test_buckets.a", f"{root}/a", "k", 4)
    b = write_bucketed(rows.groupBy("k").count(), "test_buckets.b", f"{root}/b", "k", 4)
    joined = a.hint("merge").join(b, "k", "left")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 1000 and joined.where("count = 10").count() == 1000


def test_periods_from_daily_summaries(spark):
    draw = random.Random(2)
    start = datetime(2024, 1, 1, 12)
    rows = [(g, start + timedelta(days=draw.randrange(120)), draw.choice([None, *range(n)]), draw.choice([None, draw.randrange(1, 10_000)]))
            for g, n in (("large", 3_000), ("small", 20)) for _ in range(8_000 if n > 100 else 60)]
    rows += [("empty", start, None, None)]
    df = spark.createDataFrame(rows, "g string, t timestamp, who int, seconds int")
    firsts = {"week": lambda d: d - timedelta(days=d.weekday()), "month": lambda d: d.replace(day=1),
              "quarter": lambda d: date(d.year, (d.month - 1) // 3 * 3 + 1, 1)}
    exact = defaultdict(list)
    for g, t, who, seconds in rows:
        for kind, first in firsts.items():
            exact[g, kind, first(t.date())].append((who, seconds))
    found = by_period(daily_summaries(df, ["g"], "t", "who", "seconds"), ["g"]).collect()
    assert len(found) == len(exact)
    for r in found:
        mine = exact[r["g"], r["period_type"], r["period_start"]]
        people, values = {w for w, _ in mine} - {None}, [s for _, s in mine if s is not None]
        assert r["n"] == len(mine)
        assert abs(r["distinct"] - len(people)) <= (2 if len(people) < 40 else 0.05 * len(people))
        assert (r["median"] is None) == (not values)
        if values:
            assert max(sum(v < r["median"] for v in values), sum(v > r["median"] for v in values)) <= 0.53 * len(values)


def test_respondent_summaries(spark, sf001):
    found = warehouse.respondent_summaries_by_period(spark, sf001).collect()
    totals = {kind: sum(r["responses"] for r in found if r["period_type"] == kind) for kind in ("week", "month", "quarter")}
    ids = spark.read.parquet(f"{sf001}/survey_responses.parquet").select("response_id").distinct().count()
    assert set(totals.values()) == {ids}
