"""Small frames and tables for tests."""

from __future__ import annotations

import datetime as dt

from layerline.session import run_folder
from layerline.sources.tables import VersionedTable

EDGE_SCHEMA = ("k1 string, k2 string, v string, note string, file_name string, "
               "created_ts timestamp, modified_ts timestamp")


def ts(y, m, d, h=0, mi=0):
    return dt.datetime(y, m, d, h, mi, tzinfo=dt.timezone.utc)


def fresh_table(spark, name="t"):
    root = run_folder(spark, "test")
    table = VersionedTable(f"test_ns.{name}", f"{root}/{name}")
    table.drop_definition(spark)
    return table


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
