"""File landing: declared schema, file names, quarantine and restart, on made-up files."""

import os

from pyspark.sql import types as T

from layerline.session import run_folder
from layerline.sources.files import SMALL_FILES, SMALL_JSON, LandingTables, land_files, process_new_files, read_landed

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("file_name", T.StringType()),
])


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _tables(spark, folder, name):
    for t in (f"stg_test.{name}", f"stg_test.{name}_q"):
        spark.sql(f"DROP TABLE IF EXISTS {t}")
    return LandingTables(f"stg_test.{name}", f"stg_test.{name}_q", f"{folder}/_cp", f"{folder}/tables")


def test_json_lines_land_with_quarantine_and_restart(spark):
    # Made-up export lines, including a line that is not JSON and one with a non-numeric id.
    folder = run_folder(spark, "test-land-json")
    root = f"{folder}/landing"
    tables = _tables(spark, folder, "json_rows")
    _write(root, "a/day1.json", '{"id": 1, "name": " padded "}\n{"id": 2, "name": null}\nnot json at all\n')
    land_files(spark, root, "json", SCHEMA, tables)
    _write(root, "b/day2.json", '{"id": "x1", "name": "bad id"}\n{"id": 3, "name": "Cafe\\u0301"}\n')
    out = land_files(spark, root, "json", SCHEMA, tables)
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, " padded ", "a/day1.json"), (2, None, "a/day1.json"), (3, "Cafe\u0301", "b/day2.json")]
    bad = sorted((r["file_name"], r["raw_line"], r["reason"]) for r in spark.table(tables.quarantine).collect())
    assert bad == [("a/day1.json", "not json at all", "not valid JSON"),
                   ("b/day2.json", '{"id": "x1", "name": "bad id"}', "value does not match the declared type")]


def test_csv_keeps_empty_strings_and_quarantines_short_lines(spark):
    # Made-up CSV: an empty quoted field is an empty string, an empty unquoted field is NULL.
    folder = run_folder(spark, "test-land-csv")
    root = f"{folder}/landing"
    tables = _tables(spark, folder, "csv_rows")
    _write(root, "dir/f.csv", 'id,name,file_name\n"1","",\n"2",,\n"3"\n"x","y",\n')
    out = land_files(spark, root, "csv", SCHEMA, tables)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "", "dir/f.csv"), (2, None, "dir/f.csv")]
    reasons = sorted(r["reason"] for r in spark.table(tables.quarantine).collect())
    assert reasons == ["expected 3 fields, found 1", "value does not match the declared type"]


def test_small_files_share_a_task(spark):
    # Made-up export of 300 files with one row each.
    folder = run_folder(spark, "test-small-files")
    for i in range(300):
        _write(f"{folder}/landing", f"day{i % 7}/{i}.json", f'{{"id": {i}}}\n')
    before = [spark.conf.get(key) for key in SMALL_FILES]
    seen = []
    process_new_files(read_landed(spark, f"{folder}/landing", "json", SCHEMA, stream=True),
                      lambda batch, _: seen.append((batch.count(), batch.rdd.getNumPartitions())), f"{folder}/_cp")
    assert [rows for rows, _ in seen] == [300] and seen[0][1] <= spark.sparkContext.defaultParallelism + 1
    assert [spark.conf.get(key) for key in SMALL_FILES] == before


def test_files_read_whole_give_the_rows_of_the_line_reader(spark):
    # Made-up lines: blank, cut off, mistyped, not UTF-8, after a byte order mark, and with each kind of line end.
    folder = run_folder(spark, "test-small-json")
    os.makedirs(f"{folder}/landing/a b+c")
    for name, data in {
        "a b+c/1.json": b'\xef\xbb\xbf{"id": 1, "name": " x "}\r\n \t\n\n{"id": 2, "name": null}\r{"id": 3}',
        "2.json": b'{"id": "x", "name": "bad id"}\n{"id": 4, "na\nnot json\n"text"\n{}\n',
        "3.json": b'{"id": 5, "name": "\xff"}\n{"id": 6, "name": "Caf\xc3\xa9\xe2\x80\xa8"}\n', "4.json": b"",
    }.items():
        with open(f"{folder}/landing/{name}", "wb") as fh:
            fh.write(data)
    read = lambda fmt: sorted(map(repr, read_landed(spark, f"{folder}/landing", fmt, SCHEMA).collect()))
    assert read(SMALL_JSON) == read("json") and len(read("json")) >= 10


def test_folders_are_walked_in_one_job(spark):
    # Made-up export of 40 folders with 40 folders each; Spark's defaults take a job for each of the 40.
    folder = run_folder(spark, "test-many-folders")
    for i in range(1600):
        _write(f"{folder}/landing", f"{i // 40}/{i}/rows.json", f'{{"id": {i}}}\n')
    spark.sparkContext.setJobGroup("many-folders", "")
    read_landed(spark, f"{folder}/landing", SMALL_JSON, SCHEMA, stream=True)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("many-folders")) <= 2
