from pyspark.sql import functions as F

from layerline.functions.hashing import prefixed_hash, surrogate_key


def _h(spark, values, fn=surrogate_key):
    df = spark.createDataFrame([values], "a string, b string")
    return df.select(fn(["a", "b"]).alias("h")).first()["h"]


def test_known_key_hashes(spark):
    assert _h(spark, ("1", "A")) == "b3ea46eb5b8877f092065c7f125c20a4"
    assert _h(spark, ("1", None)) == "9902a3dc3ffe71035ef18229afae9987"
    assert _h(spark, ("1", "")) == "eb4046d4d10c8ae654fd50bace243939"


def test_separator_collision_and_prefixed_variant(spark):
    assert _h(spark, ("a-b", "c")) == _h(spark, ("a", "b-c")) == "7b193b3d33184464106f41ddf733783b"
    assert _h(spark, ("a-b", "c"), prefixed_hash) != _h(spark, ("a", "b-c"), prefixed_hash)
    assert _h(spark, (None, "x"), prefixed_hash) != _h(spark, ("_dbt_utils_surrogate_key_null_", "x"), prefixed_hash)


def test_hash_never_null_and_order_matters(spark):
    df = spark.createDataFrame([(None, None), ("x", "y")], "a string, b string")
    out = df.select(surrogate_key(["a", "b"]).alias("h1"), surrogate_key(["b", "a"]).alias("h2")).collect()
    assert all(r["h1"] is not None for r in out)
    assert out[1]["h1"] != out[1]["h2"]


def test_non_string_columns_cast_plainly(spark):
    df = spark.createDataFrame([(5, True)], "n bigint, flag boolean")
    got = df.select(surrogate_key(["n", "flag"]).alias("h"), F.md5(F.lit("5-true")).alias("e")).first()
    assert got["h"] == got["e"]
