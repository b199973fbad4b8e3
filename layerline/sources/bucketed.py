"""Tables stored in buckets of a key, which join on that key without an exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame

from layerline.sources.tables import ensure_namespace


def write_bucketed(df: DataFrame, name: str, path: str, by: str, buckets: int | None = None) -> DataFrame:
    """Replace the table ``name`` with ``df``, in sorted buckets of ``by``, and return it.

    Tables that are to be joined need the same number of buckets, by default
    that of shuffle partitions.  Rows are exchanged once, on their way in, so
    that every bucket is one file.
    """
    spark = df.sparkSession
    namespace = name.split(".")[0]
    ensure_namespace(spark, namespace, f"{path.rsplit('/', 1)[0]}/{namespace}.db")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.repartition(buckets, by).write.option("path", path).bucketBy(buckets, by).sortBy(by).saveAsTable(name)
    return spark.table(name)
