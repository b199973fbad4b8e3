"""Landing raw export files into staging with a declared schema.

Files are read as a Structured Streaming file source with
``trigger(availableNow=True)``: the checkpoint remembers which files were
landed, so a restart lands only new files.  Each micro-batch is split into
well-formed rows (appended to the staging table with the file they came from,
relative to the landing root) and malformed lines (appended to a quarantine
table with the file, the raw line and a reason).  Both tables are
partitioned by micro-batch id and each batch overwrites only its own
partition, so a batch replayed after a failure replaces its earlier output
instead of doubling it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerline.sources.tables import ensure_namespace

CORRUPT = "_corrupt_record"
BATCH_COL = "landing_batch"
# Timestamps in landed text files: ISO-8601 with microseconds and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Value standing for NULL in CSV files: an unquoted empty field.  A quoted
# empty field ("") stays an empty string.
CSV_NULL = "\u0001"
# Exports are many files of a few rows.  By default Spark lists each file of a
# batch in a task of its own, walks most folders in the driver, and reads about
# thirty files in one task.
SMALL_FILES = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "24",
    "spark.sql.files.openCostInBytes": "131072",
}
# A format besides those of Spark: JSON lines in uncompressed files of at most a few MB.  Each file is read whole,
# as setting up Spark's line reader for a file takes longer than parsing its rows.
SMALL_JSON = "small-json"
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("raw_line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _strip_scheme(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


def relative_file(root: str) -> Column:
    """The source file of each row, relative to the landing root."""
    base = _strip_scheme(root).rstrip("/") + "/"
    # The metadata column holds a URL: names come percent-encoded, but a plus sign is itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    pos = F.instr(path, base)
    return F.when(pos > 0, F.substring(path, pos + len(base), F.length(path))).otherwise(path)


def reader_options(fmt: str) -> dict[str, str]:
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "timestampFormat": TIMESTAMP_FORMAT,
            "recursiveFileLookup": "true"}
    if fmt == "csv":
        opts.update({"header": "true", "quote": '"', "escape": '"', "nullValue": CSV_NULL,
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return opts


def with_corrupt_column(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema if f.name != CORRUPT] + [T.StructField(CORRUPT, T.StringType())])


def _reason(fmt: str, n_fields: int) -> Column:
    raw = F.col(CORRUPT)
    if fmt in ("json", SMALL_JSON):
        return F.when(F.from_json(raw, "map<string,string>").isNull(), F.lit("not valid JSON")).otherwise(
            F.lit("value does not match the declared type"))
    fields = F.size(F.split(raw, r',(?=(?:[^"]*"[^"]*")*[^"]*$)'))
    return F.when(fields != n_fields, F.format_string("expected %d fields, found %d", F.lit(n_fields), fields)
                  ).otherwise(F.lit("value does not match the declared type"))


def split_landed(raw: DataFrame, schema: T.StructType, fmt: str) -> tuple[DataFrame, DataFrame]:
    """Well-formed rows (declared columns, ``file_name`` from the path) and quarantined lines."""
    good = raw.where(F.col(CORRUPT).isNull()).select(
        *[F.col("_landed_file").alias(f.name) if f.name == "file_name" else F.col(f.name) for f in schema])
    bad = raw.where(F.col(CORRUPT).isNotNull()).select(
        F.col("_landed_file").alias("file_name"), F.col(CORRUPT).alias("raw_line"),
        _reason(fmt, len(schema)).alias("reason"))
    return good, bad


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """The settings ``SMALL_FILES`` for as long as the context lasts."""
    before = {key: spark.conf.get(key) for key in SMALL_FILES}
    try:
        for key, value in SMALL_FILES.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _parsed_lines(files: DataFrame, schema: T.StructType, options: Mapping[str, str]) -> DataFrame:
    """The rows of ``files``, whose ``content`` holds whole files, as Spark's JSON reader gives them.

    Every line is one row; a line that holds an array is malformed.
    """
    text = F.col("content").cast("string")
    lines = files.select("_landed_file", F.is_valid_utf8(text).alias("valid"),
                         F.explode(F.split(F.ltrim(text, F.lit("\ufeff")), r"\r\n|[\r\n]")).alias("line"))
    # Splitting puts a replacement character where bytes are not UTF-8.
    broken = ~F.col("valid") & F.contains("line", F.lit("\ufffd"))
    rows = lines.where(F.btrim("line", F.lit(" \t")) != "").select(
        "_landed_file", F.when(broken, F.col("line")).alias("broken"),
        F.from_json(F.when(~broken, F.col("line")), with_corrupt_column(schema), dict(options)).alias("row"))
    return rows.select("row.*", "broken", "_landed_file").withColumn(CORRUPT, F.coalesce(CORRUPT, "broken")).drop("broken")


def read_landed(spark: SparkSession, root: str, fmt: str, schema: T.StructType,
                options: Mapping[str, str] | None = None, stream: bool = False) -> DataFrame:
    """Files under ``root`` with the declared schema, a corrupt-line column and their relative path."""
    opts = {**reader_options(fmt), **(options or {})}
    reader = (spark.readStream if stream else spark.read).options(**opts)
    with small_files(spark):  # the folders are walked here for the first time
        if fmt == SMALL_JSON:
            files = reader.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").load(root)
            return _parsed_lines(files.select("content", relative_file(root).alias("_landed_file")), schema, opts)
        df = reader.format(fmt).schema(with_corrupt_column(schema)).load(root)
    return df.select("*", relative_file(root).alias("_landed_file"))


def process_new_files(rows: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append") -> None:
    """Pass the stream ``rows`` to ``handle`` batch by batch until every file not yet seen is processed."""
    with small_files(rows.sparkSession):
        query = (rows.writeStream.outputMode(output_mode).foreachBatch(handle)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


def _partitioned_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    namespace = name.split(".")[0]
    ensure_namespace(spark, namespace, f"{path.rsplit('/', 1)[0]}/{namespace}.db")
    if spark.catalog.tableExists(name):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {name} ({cols}, `{BATCH_COL}` bigint) USING parquet "
              f"PARTITIONED BY (`{BATCH_COL}`) LOCATION '{path}'")


def write_batch_partition(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace one micro-batch's partition of ``table`` (dynamic partition overwrite)."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.insertInto(table, overwrite=True)


@dataclass(frozen=True)
class LandingTables:
    """Where a landing job writes: staging and quarantine tables, and the stream checkpoint."""

    staging: str
    quarantine: str
    checkpoint: str
    root: str


def land_files(
    spark: SparkSession,
    landing_root: str,
    fmt: str,
    schema: T.StructType,
    tables: LandingTables,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Land every file not landed before; returns the staging table's declared columns."""
    _partitioned_table(spark, tables.staging, schema, f"{tables.root}/staging")
    _partitioned_table(spark, tables.quarantine, QUARANTINE_SCHEMA, f"{tables.root}/quarantine")
    opts = {"maxFilesPerTrigger": str(max_files_per_batch)} if max_files_per_batch else {}
    stream = read_landed(spark, landing_root, fmt, schema, opts, stream=True)

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        staged = batch.persist()
        good, bad = split_landed(staged, schema, fmt)
        write_batch_partition(good, tables.staging, batch_id)
        write_batch_partition(bad, tables.quarantine, batch_id)
        staged.unpersist()

    process_new_files(stream, land_batch, tables.checkpoint)
    # Read by path, so a later run re-creating the table name cannot change this result.
    return spark.read.parquet(f"{tables.root}/staging").select(*[f.name for f in schema])
