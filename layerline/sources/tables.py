"""Catalog tables with versioned storage.

Parquet has no row-level update, and overwriting a path that is being read
deletes the data before the job fails.  A table here is therefore an external
catalog table whose data lives in one folder per version; a load writes the
next state to a new folder and only then repoints the table
(``ALTER TABLE ... SET LOCATION``), so readers always see a complete version
and a failed write leaves the previous one in place.  Table and column
descriptions live in the catalog and survive repointing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def scan_model(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """Read an upstream model: a catalog table by name, or files by path."""
    if "/" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)


def staging_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a raw table unchanged under a staging name (a temporary view)."""
    df.select("*").createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a catalog namespace (one per layer) with an explicit location."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {_sql_string(location)}")


@dataclass(frozen=True)
class VersionedTable:
    """An external Parquet table in ``namespace.table`` with versions under ``root``."""

    name: str
    root: str

    @property
    def namespace(self) -> str:
        return self.name.split(".")[0]

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        # Another session (a streaming query's clone) may have repointed the
        # table; drop this session's cached relation before reading.
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """The table's current data read by path: later changes to the catalog
        entry (another run recreating the same name) do not affect it."""
        return spark.read.parquet(self.location(spark))

    def location(self, spark: SparkSession) -> str | None:
        if not self.exists(spark):
            return None
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(self.name)}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        return None

    def comments(self, spark: SparkSession) -> tuple[str | None, dict[str, str]]:
        if not self.exists(spark):
            return None, {}
        table_comment = spark.catalog.getTable(self.name).description
        cols = {c.name: c.description for c in spark.catalog.listColumns(self.name) if c.description}
        return table_comment, cols

    def new_version_path(self, tag: str) -> str:
        safe = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in tag)
        return f"{self.root}/v-{safe}-{uuid.uuid4().hex[:8]}"

    def drop_definition(self, spark: SparkSession) -> None:
        """Forget the catalog entry; the external data folders stay untouched."""
        spark.sql(f"DROP TABLE IF EXISTS {_quote(self.name)}")

    def publish(
        self,
        df: DataFrame,
        tag: str,
        description: str | None = None,
        column_docs: dict[str, str] | None = None,
    ) -> str:
        """Write ``df`` as a new version and point the table at it.

        The schema of an existing table is replaced when the new version's
        columns differ (columns added by schema evolution); descriptions are
        carried over in either case.
        """
        spark = df.sparkSession
        ensure_namespace(spark, self.namespace, f"{self.root.rsplit('/', 1)[0]}/{self.namespace}.db")
        path = self.new_version_path(tag)
        df.write.mode("errorifexists").parquet(path)
        same_schema = False
        if self.exists(spark):
            current = [(f.name.lower(), f.dataType.simpleString()) for f in self.read(spark).schema]
            same_schema = current == [(f.name.lower(), f.dataType.simpleString()) for f in df.schema]
        if same_schema:
            spark.sql(f"ALTER TABLE {_quote(self.name)} SET LOCATION {_sql_string(path)}")
            spark.sql(f"REFRESH TABLE {_quote(self.name)}")
            self.describe(spark, description, column_docs)
        else:
            old_comment, old_docs = self.comments(spark)
            table_comment = description if description is not None else old_comment
            docs = dict(old_docs)
            docs.update(column_docs or {})
            self.drop_definition(spark)
            cols = ", ".join(
                f"`{f.name}` {f.dataType.simpleString()}"
                + (f" COMMENT {_sql_string(docs[f.name])}" if f.name in docs else "")
                for f in df.schema
            )
            comment = f" COMMENT {_sql_string(table_comment)}" if table_comment else ""
            spark.sql(
                f"CREATE TABLE {_quote(self.name)} ({cols}) USING parquet "
                f"LOCATION {_sql_string(path)}{comment}"
            )
        return path

    def create_empty(self, spark: SparkSession, schema, tag: str = "empty") -> str:
        """An existing, empty table with the given schema."""
        return self.publish(spark.createDataFrame([], schema), tag)

    def describe(self, spark: SparkSession, description: str | None = None,
                 column_docs: dict[str, str] | None = None) -> None:
        """Set the table description and column descriptions given (others are kept)."""
        if description is not None:
            self._set_table_comment(spark, description)
        for col, text in (column_docs or {}).items():
            self._set_column_comment(spark, col, text)

    def _set_table_comment(self, spark: SparkSession, text: str) -> None:
        spark.sql(f"COMMENT ON TABLE {_quote(self.name)} IS {_sql_string(text)}")

    def _set_column_comment(self, spark: SparkSession, col: str, text: str) -> None:
        spark.sql(f"ALTER TABLE {_quote(self.name)} ALTER COLUMN `{col}` COMMENT {_sql_string(text)}")


def write_documented_table(
    df: DataFrame,
    table: VersionedTable,
    description: str,
    column_docs: dict[str, str],
    tag: str = "documented",
) -> str:
    """Write ``df`` into its layer's namespace with table and column descriptions."""
    return table.publish(df, tag, description=description, column_docs=column_docs)


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """Catalog read-back: one row per column with its type and description."""
    table_comment = spark.catalog.getTable(name).description
    rows = [
        (c.name, spark.table(name).schema[c.name].dataType.simpleString(), c.description or None, table_comment)
        for c in spark.catalog.listColumns(name)
    ]
    return spark.createDataFrame(
        rows, "column_name string, data_type string, comment string, table_comment string"
    )


def append_to_table(df: DataFrame, name: str, path: str) -> None:
    """Append rows to an append-only external table, creating it on first use.

    Appending only adds files, so readers never see a partial rewrite.
    """
    spark = df.sparkSession
    namespace = name.split(".")[0]
    ensure_namespace(spark, namespace, f"{path.rsplit('/', 1)[0]}/{namespace}.db")
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING parquet LOCATION {_sql_string(path)}")
    df.write.insertInto(name)


def replace_in_table(df: DataFrame, name: str, path: str, by: str, value: str) -> None:
    """Write the rows of one ``by`` value to an external table in place of that value's earlier rows."""
    spark = df.sparkSession
    namespace = name.split(".")[0]
    ensure_namespace(spark, namespace, f"{path.rsplit('/', 1)[0]}/{namespace}.db")
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING parquet PARTITIONED BY (`{by}`) LOCATION {_sql_string(path)}")
    folder = f"{path}/{uuid.uuid4().hex[:12]}"
    df.drop(by).write.parquet(folder)
    part = f"PARTITION (`{by}`={_sql_string(value)})"
    spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS {part} LOCATION {_sql_string(folder)}")
    spark.sql(f"ALTER TABLE {_quote(name)} {part} SET LOCATION {_sql_string(folder)}")
    spark.catalog.refreshTable(name)


LOAD_DATE = "load_date"


@dataclass(frozen=True)
class PartitionedTable(VersionedTable):
    """An external Parquet table partitioned by ``load_date``, the date of ``created_ts``.

    A key's ``created_ts`` is set when it is first inserted and never moves, so
    its partition never changes.  An incremental run therefore rewrites only
    the partitions holding keys it updates, plus the partition of its own
    run date for inserts; every other partition is left as written.  Each
    rewrite is a dynamic partition overwrite, which replaces exactly the
    partitions present in the output.  ``read`` hides the partition column.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name).drop(LOAD_DATE)

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Current partitions read by path (partition column dropped)."""
        cols = self.read(spark).columns
        return spark.read.parquet(self.location(spark)).select(*cols)

    def read_partitions(self, spark: SparkSession, dates) -> DataFrame:
        """Rows of the listed load dates only (partition pruning)."""
        from pyspark.sql import functions as F

        spark.catalog.refreshTable(self.name)
        return spark.table(self.name).where(F.col(LOAD_DATE).isin(list(dates))).drop(LOAD_DATE)

    def publish(self, df: DataFrame, tag: str, description: str | None = None,
                column_docs: dict[str, str] | None = None) -> str:
        """Replace the whole table with ``df`` under a new folder (a first load or full refresh)."""
        from pyspark.sql import functions as F

        spark = df.sparkSession
        ensure_namespace(spark, self.namespace, f"{self.root.rsplit('/', 1)[0]}/{self.namespace}.db")
        path = self.new_version_path(tag)
        old_comment, old_docs = self.comments(spark)
        table_comment = description if description is not None else old_comment
        docs = {**old_docs, **(column_docs or {})}
        data = df.withColumn(LOAD_DATE, F.to_date("created_ts"))
        data.write.partitionBy(LOAD_DATE).mode("errorifexists").parquet(path)
        self.drop_definition(spark)
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}"
            + (f" COMMENT {_sql_string(docs[f.name])}" if f.name in docs else "")
            for f in data.schema
        )
        comment = f" COMMENT {_sql_string(table_comment)}" if table_comment else ""
        spark.sql(f"CREATE TABLE {_quote(self.name)} ({cols}) USING parquet PARTITIONED BY (`{LOAD_DATE}`) "
                  f"LOCATION {_sql_string(path)}{comment}")
        spark.sql(f"ALTER TABLE {_quote(self.name)} RECOVER PARTITIONS")
        return path

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df`` (rows carry their final ``created_ts``)."""
        from pyspark.sql import functions as F

        spark = df.sparkSession
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        table_cols = [c for c in spark.table(self.name).columns]
        data = df.withColumn(LOAD_DATE, F.to_date("created_ts"))
        data.select(*table_cols).write.insertInto(self.name, overwrite=True)
        spark.catalog.refreshTable(self.name)


RUN = "run"
#: Table property with the last run that compaction merged.
MERGED = "merged_run"


@dataclass(frozen=True)
class ChangeTable(VersionedTable):
    """An external Parquet table to which every run only adds the rows it inserts or updates.

    Run 0 holds the first load, and each later run a partition of its own, so
    no stored file is rewritten.  A run becomes visible when its partition is
    registered, after its files are complete.  ``read`` returns the row of the
    latest run for each key: only the keys of later runs are gathered, and
    the first load is passed by them.  The view ``<name>_current`` gives SQL
    readers the same rows.  ``compact`` merges all runs into run 0.
    """

    key: str = "tech_key_hash"

    def runs(self, spark: SparkSession) -> list[int]:
        return sorted(int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {_quote(self.name)}").collect())

    def _latest(self, stored: DataFrame, runs: list[int]) -> DataFrame:
        from pyspark.sql import functions as F

        if len(runs) < 2:
            return stored.drop(RUN)
        last = stored.where(F.col(RUN) > runs[0]).groupBy(self.key).agg(F.max(RUN).alias("_last"))
        return stored.join(last, self.key, "left").where(
            F.col(RUN) == F.coalesce("_last", F.lit(runs[0]))).select(*[c for c in stored.columns if c != RUN])

    def read(self, spark: SparkSession) -> DataFrame:
        spark.catalog.refreshTable(self.name)
        return self._latest(spark.table(self.name), self.runs(spark))

    def last_run(self, spark: SparkSession) -> int:
        """Number of the latest run; compaction keeps it."""
        merged = [int(r["value"]) for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(self.name)}").collect() if r["key"] == MERGED]
        return max([*self.runs(spark), *merged])

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """The rows as of now, read by path: runs added later do not affect it."""
        spark.catalog.refreshTable(self.name)
        table, folders = spark.table(self.name), {}
        for file in table.inputFiles():
            run = unquote(file).rsplit("/", 1)[0]
            folders.setdefault(run.rsplit("/", 1)[0], set()).add(run)
        parts = [spark.read.schema(table.schema).option("basePath", base).parquet(*sorted(runs))
                 for base, runs in folders.items()]
        if not parts:
            return table.drop(RUN).limit(0)
        return self._latest(reduce(DataFrame.unionByName, parts), self.runs(spark))

    def _row_schema(self, spark: SparkSession):
        from pyspark.sql import types as T

        return T.StructType([f for f in spark.table(self.name).schema if f.name != RUN])

    def _refresh(self, spark: SparkSession) -> None:
        columns = ", ".join(f"t.`{f.name}`" for f in self._row_schema(spark))
        spark.catalog.refreshTable(self.name)
        spark.sql(f"""CREATE OR REPLACE VIEW {_quote(self.name + "_current")} AS
            SELECT {columns} FROM {_quote(self.name)} t LEFT JOIN (
              SELECT `{self.key}`, max({RUN}) AS last FROM {_quote(self.name)} WHERE {RUN} > 0 GROUP BY `{self.key}`) l
            ON t.`{self.key}` = l.`{self.key}` WHERE t.{RUN} = coalesce(l.last, 0)""")

    def publish(self, df: DataFrame, tag: str, description: str | None = None,
                column_docs: dict[str, str] | None = None) -> str:
        """Replace the whole table with ``df`` as run 0 of a new folder."""
        spark = df.sparkSession
        ensure_namespace(spark, self.namespace, f"{self.root.rsplit('/', 1)[0]}/{self.namespace}.db")
        path = self.new_version_path(tag)
        df.write.mode("errorifexists").parquet(f"{path}/{RUN}=0")
        old_comment, old_docs = self.comments(spark)
        docs = {**old_docs, **(column_docs or {})}
        comment = description if description is not None else old_comment
        self.drop_definition(spark)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" + (
            f" COMMENT {_sql_string(docs[f.name])}" if f.name in docs else "") for f in df.schema)
        spark.sql(f"CREATE TABLE {_quote(self.name)} ({cols}, {RUN} int) USING parquet PARTITIONED BY ({RUN}) "
                  f"LOCATION {_sql_string(path)}" + (f" COMMENT {_sql_string(comment)}" if comment else ""))
        spark.sql(f"ALTER TABLE {_quote(self.name)} ADD PARTITION ({RUN}=0) LOCATION {_sql_string(f'{path}/{RUN}=0')}")
        self._refresh(spark)
        return f"{path}/{RUN}=0"

    def add_rows(self, rows: DataFrame) -> str:
        """Add a run's inserted and updated rows; columns the table lacks are added to it."""
        spark = rows.sparkSession
        run = self.last_run(spark) + 1
        folder = self.new_version_path(f"run-{run}")
        rows.write.mode("errorifexists").parquet(f"{folder}/{RUN}={run}")
        self.add_runs(spark, folder, [run], rows.schema)
        return f"{folder}/{RUN}={run}"

    def add_runs(self, spark: SparkSession, folder: str, runs: Iterable[int], schema) -> None:
        """Register runs, in order, whose rows lie in ``folder`` as ``run=<number>``; one without rows needs no folder."""
        present = {c.lower() for c in spark.table(self.name).columns}
        new = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name.lower() not in present]
        if new:
            spark.sql(f"ALTER TABLE {_quote(self.name)} ADD COLUMNS ({', '.join(new)})")
        types = {f.name.lower(): f.dataType for f in schema}
        if any(types.get(f.name.lower(), f.dataType).simpleString() != f.dataType.simpleString() for f in self._row_schema(spark)):
            self._redefine(spark, types)
        parts = " ".join(f"PARTITION ({RUN}={run}) LOCATION {_sql_string(f'{folder}/{RUN}={run}')}" for run in runs)
        spark.sql(f"ALTER TABLE {_quote(self.name)} ADD {parts}")
        self._refresh(spark)

    def _redefine(self, spark: SparkSession, types: dict) -> None:
        """Give columns the ``types`` that hold their new nested fields; stored files stay, and read NULL there.

        The catalog can't change such a type in place, so the definition is
        replaced by one over the same files.
        """
        places = {run: [r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(self.name)} PARTITION ({RUN}={run})")
                        .collect() if r["col_name"] == "Location"][0] for run in self.runs(spark)}
        location, last, (comment, docs) = self.location(spark), self.last_run(spark), self.comments(spark)
        columns = ", ".join(f"`{f.name}` {types.get(f.name.lower(), f.dataType).simpleString()}" + (
            f" COMMENT {_sql_string(docs[f.name])}" if f.name in docs else "") for f in self._row_schema(spark))
        self.drop_definition(spark)
        spark.sql(f"CREATE TABLE {_quote(self.name)} ({columns}, {RUN} int) USING parquet PARTITIONED BY ({RUN}) "
                  f"LOCATION {_sql_string(location)}" + (f" COMMENT {_sql_string(comment)}" if comment else "")
                  + f" TBLPROPERTIES ('{MERGED}'='{last}')")
        spark.sql(f"ALTER TABLE {_quote(self.name)} ADD " + " ".join(
            f"PARTITION ({RUN}={run}) LOCATION {_sql_string(place)}" for run, place in places.items()))

    def compact(self, spark: SparkSession) -> str:
        """Merge all runs into run 0.

        Readers see the same rows throughout: run 0 is repointed first, and
        the later runs, now part of it, are unregistered after that.  Files
        of earlier runs stay where they are, for the storage's own retention.
        """
        later = self.runs(spark)[1:]
        path = f"{self.new_version_path('compacted')}/{RUN}=0"
        self.snapshot(spark).write.mode("errorifexists").parquet(path)
        spark.sql(f"ALTER TABLE {_quote(self.name)} SET TBLPROPERTIES ('{MERGED}'='{self.last_run(spark)}')")
        spark.sql(f"ALTER TABLE {_quote(self.name)} PARTITION ({RUN}=0) SET LOCATION {_sql_string(path)}")
        if later:
            parts = ", ".join(f"PARTITION ({RUN}={run})" for run in later)
            spark.sql(f"ALTER TABLE {_quote(self.name)} DROP {parts}")
        self._refresh(spark)
        return path
