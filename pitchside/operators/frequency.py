"""Conditional frequency tables: the modelling step behind every form model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def conditional_frequency(df: DataFrame, given: Sequence[str], outcome: Sequence[str]) -> DataFrame:
    """n, n_given and ratio = n / n_given for each observed (given, outcome).

    A null given or outcome value is its own group; unseen outcomes have no
    row; ratios sum to 1 within each given group. The data is aggregated once
    (partial aggregation before the shuffle); n_given is a windowed sum over the
    small aggregated table, partitioned by the given columns.
    """
    cells = df.groupBy(*given, *outcome).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*given)
    return (cells.withColumn("n_given", F.sum("n").over(w))
            .withColumn("ratio", F.col("n") / F.col("n_given")))
