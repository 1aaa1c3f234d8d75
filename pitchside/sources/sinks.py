"""Table sinks: append-only logs, versioned snapshots, CSV exchange.

Snapshots are replaced by writing a complete new version folder next to the
old ones and reading the newest finished version (one with a ``_SUCCESS``
marker). Replacement is therefore atomic for readers, a failed or retried job
never leaves a half-written table in place, and a plan may read the current
version while writing the next. Nothing here deletes a path it was given.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 skip_empty: bool = False) -> None:
    """Append a batch to a log table, optionally partitioned (by date, say).

    With ``skip_empty`` an empty batch writes nothing (one cheap ``isEmpty``
    probe that stops at the first row).
    """
    if skip_empty and df.isEmpty():
        return
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    return spark.read.parquet(path)


def append_new_rows(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                    partition_by: list[str] | None = None, since: str | None = None) -> None:
    """Append the rows of ``df`` whose ``keys`` the log at ``path`` does not hold yet.

    Re-running a load, or running it after a crash that left some of its rows
    stored, adds each keyed row once. Only the key columns of the stored log
    are read (an anti-join), and new files are added beside the old ones, so
    the plan never overwrites what it reads. All rows of one key must come in
    the same load (copies of a row are then kept as they came).

    ``since`` names a time column that is one of the keys: a stored row can then
    only match a new one at or after the batch's earliest time, so only stored
    rows from then on are read (the bound is a scalar subquery that reaches the
    Parquet scan) and the anti-join's cost follows the batch, not the history.
    """
    if since is not None and since not in keys:
        raise ValueError(f"since column {since!r} must be one of the keys {keys}")
    stored = read_if_exists(spark, path)
    if stored is not None:
        if since is not None:
            stored = stored.where(F.col(since) >= df.agg(F.min(since)).scalar())
        df = df.join(stored.select(*keys).distinct(), keys, "left_anti")
    append_table(df, path, partition_by)


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version folder under ``root`` and return its path."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest finished version under ``root``, or None."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(jroot) if st.isDirectory())
    for name in reversed(names):
        candidate = f"{root.rstrip('/')}/{name}"
        marker = spark._jvm.org.apache.hadoop.fs.Path(candidate + "/_SUCCESS")
        if name.startswith("v") and fs.exists(marker):
            return candidate
    return None


def read_latest(spark: SparkSession, root: str, schema: StructType | str | None = None) -> DataFrame | None:
    path = latest_version(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def replace_snapshot(df: DataFrame, root: str) -> str:
    """Replace a snapshot table as a whole (a new version; readers switch at once)."""
    return write_version(df, root)


def create_table(df: DataFrame, path: str) -> None:
    """Create a table that must not exist yet."""
    df.write.mode("errorifexists").parquet(path)


# ---- CSV exchange ---------------------------------------------------------------------------

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "NA",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "encoding": "UTF-8"}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a header CSV: text quoted with '"', nulls as NA, booleans TRUE/FALSE.

    Leading and trailing spaces are kept. ``path`` must be a new folder: an
    export is replaced by writing a new folder (see ``write_csv_version``).
    """
    out = df.select(*[F.upper(F.col(f.name).cast("string")).alias(f.name)
                      if isinstance(f.dataType, BooleanType) else F.col(f.name)
                      for f in df.schema.fields])
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_csv_version(df: DataFrame, root: str) -> str:
    """Replace a CSV export by writing a new version folder; returns its path."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"
    write_csv_table(df, path)
    return path


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header CSV written by ``write_csv_table`` back with an explicit schema.

    Booleans are read as text and mapped from TRUE/FALSE.
    """
    as_text = StructType([StructField(f.name, StringType(), True)
                          if isinstance(f.dataType, BooleanType) else f
                          for f in schema.fields])
    df = spark.read.schema(as_text).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    return df.select(*[
        F.when(F.col(f.name) == "TRUE", True).when(F.col(f.name) == "FALSE", False)
        .otherwise(F.lit(None).cast("boolean")).alias(f.name)
        if isinstance(f.dataType, BooleanType) else F.col(f.name)
        for f in schema.fields])
