"""Intermediate results kept as tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchside.session import scratch_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a new Parquet table and read again.

    In a loop this is better than a checkpoint, whose size Spark goes on
    estimating from the plan it came from: with a join in every round the
    estimate squares each time.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
