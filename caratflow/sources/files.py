"""File formats the jobs read and write: JSON lines, JSON batches, CSV,
and published tables.

Publishing replaces a catalog table atomically from a reader's view: the new
version is written completely to a fresh folder and registered as a table of
its own (partitions included), and only then is the published name, a view,
pointed at it in one catalog change.  A failed write leaves the old version
in place; readers never see a half-written or mixed table.  Old versions are
left for the operator's retention policy.
"""
from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The currency-rate seed: declared types of its columns.
RATE_SEED_SCHEMA = ("symbol string, code string, currency_name string, exchange_rate decimal(9,6), "
                    "country_code string")


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines under a declared nested schema; a malformed line fails the
    read (use :mod:`caratflow.sources.event_lines` to split them off first)."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_json_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A folder of ``.json`` files each holding an array or one object.
    Unparsable files become one row with ``_corrupt_record`` set."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    schema = schema.add("_corrupt_record", "string")
    return (spark.read.schema(schema).option("multiLine", True).option("pathGlobFilter", "*.json")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record").json(path))


def export_jsonl(df: DataFrame, path: str, drop: tuple[str, ...] = ()) -> None:
    """Write rows as UTF-8 JSON lines: NULL fields written as null, non-ASCII
    text as itself, nested lists and records as JSON arrays and objects."""
    df.drop(*drop).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_csv_report(df: DataFrame, path: str) -> None:
    """A headed UTF-8 CSV report (values quoted where needed)."""
    df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A headed UTF-8 CSV file under a declared schema."""
    return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
            .option("multiLine", True).option("mode", "FAILFAST").csv(path))


def publish_table(df: DataFrame, name: str, base_dir: str, partition_by: list[str] | None = None) -> str:
    """Replace (or create) the published table ``name`` with ``df``.

    ``name`` is ``database.table``; the database is created if needed.  The
    rows are written to ``<base_dir>/<table>/v-<id>``, registered as table
    ``<table>__v_<id>``, and ``name`` becomes a view of that version.
    Returns the new location.
    """
    spark = df.sparkSession
    db, table = name.split(".", 1)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    version = uuid.uuid4().hex[:12]
    location = f"{base_dir.rstrip('/')}/{table}/v-{version}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(location)
    versioned = f"`{db}`.`{table}__v_{version}`"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {versioned} ({cols}) USING parquet{part} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {versioned} RECOVER PARTITIONS")
    spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{table}` AS SELECT * FROM {versioned}")
    return location


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a view: readers get the current plan, recomputed
    on read (cheap models, or ones that must always reflect their inputs)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def append_table(df: DataFrame, name: str, path: str) -> None:
    """Create ``database.table`` at ``path`` if absent, then append ``df``."""
    spark = df.sparkSession
    db = name.split(".", 1)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    df.write.mode("append").format("parquet").option("path", path).saveAsTable(name)


def with_month(df: DataFrame, date_id_col: str = "date_id") -> DataFrame:
    """Add ``year_month`` (yyyyMM) from a yyyyMMdd date id, for partitioning."""
    return df.withColumn("year_month", F.substring(date_id_col, 1, 6))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the caller has made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_stored(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet rows that earlier runs stored, or None when there was no run.
    Any other failure to read is raised, so a run never redoes stored work.

    Give the ``schema`` of a partitioned table: a run may have stored no row and so no
    file, and folder names alone do not tell text from numbers."""
    try:
        return spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest_batch(spark: SparkSession, path: str) -> int:
    """The highest number among the ``batch=<number>`` folders of a table, empty ones included."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    stored = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return max(int(name.removeprefix("batch=")) for name in (f.getPath().getName() for f in stored)
               if name.startswith("batch="))


# Folder name for listings without a suffix; an empty partition value would be read as NULL.
NO_SUFFIX = "-"


def write_by_suffix(listings: DataFrame, path: str, mode: str) -> None:
    """Write listings into one folder per locale suffix."""
    (listings.withColumn("suffix", F.when(F.col("suffix") == "", NO_SUFFIX).otherwise(F.col("suffix")))
     .write.mode(mode).partitionBy("suffix").parquet(path))


def read_by_suffix(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """Listings as :func:`write_by_suffix` stored them, or None when no run has."""
    stored = read_stored(spark, path, schema)
    return stored and stored.withColumn("suffix", F.when(F.col("suffix") == NO_SUFFIX, "").otherwise(
        F.col("suffix").cast("string")))
