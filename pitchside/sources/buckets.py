"""Logs partitioned by a hash of the fixture: a load reads only the partitions that its own fixtures are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.sources.sinks import read_if_exists

#: Partitions of a log. A stored log keeps the number it was written with.
BUCKETS = 256


def with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("fixture_id"), F.lit(BUCKETS)).cast("int"))


def write_buckets(rows: DataFrame, path: str, mode: str) -> None:
    """Write ``rows`` (with buckets) so that one task writes the whole of a bucket.

    A load then adds at most one file to each bucket, however many tasks worked it out.
    """
    rows.repartition("bucket").write.mode(mode).partitionBy("bucket").parquet(path)


def stored_beside(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame | None:
    """The part of the log at ``path`` that can hold fixtures of ``rows`` (with buckets), or None if there is no log yet."""
    stored = read_if_exists(spark, path)
    if stored is None:
        return None
    return stored.where(F.col("bucket").isin([r.bucket for r in rows.select("bucket").distinct().collect()]))


def append_first_loads(spark: SparkSession, rows: DataFrame, path: str, load: list[str], keys: list[str]) -> None:
    """Log ``rows`` of fixtures that have no earlier load stored.

    ``load`` are the columns that put a fixture's loads in order, ``keys`` those
    that tell its rows apart. A load that comes late is logged although a later one is stored,
    so readers take each fixture's earliest. Rows already stored are not stored again.
    """
    rows = with_bucket(rows).persist()
    try:
        new, stored = rows, stored_beside(spark, path, rows)
        if stored is not None:
            known = stored.groupBy("fixture_id").agg(F.min(F.struct(*load)).alias("known"))
            new = (rows.join(known, "fixture_id", "left").where(F.col("known").isNull() | (F.struct(*load) <= F.col("known")))
                   .drop("known").join(stored.select(*keys), keys, "left_anti"))
        write_buckets(new, path, "append")
    finally:
        rows.unpersist()
