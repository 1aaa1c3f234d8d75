"""Per-key selection: newest row, nth row, first load, top-k, global latest.

Top-1 and top-k use ``row_number`` filtered by rank, which Spark plans as a
``WindowGroupLimit``: each map task keeps only the best ``k`` rows per key
before the shuffle, so a key holding a large share of a log never arrives
whole in one task. Selections that need every row of a group (the earliest
load of a fixture) aggregate first and join back, so the per-key work is a
partial aggregate, not a window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _orders(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def nth_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                n: int = 1) -> DataFrame:
    """The n-th row of each key in the given order (1 = first)."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == n).drop("_rn")


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  k: int) -> DataFrame:
    """The first ``k`` rows of each key in the given order."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: str = "polled_at") -> DataFrame:
    """The newest row of each key (rows tied on the newest time must be identical)."""
    return nth_per_key(df, keys, [F.col(time_col).desc()], 1)


def rows_at_key_extreme(df: DataFrame, keys: Sequence[str], time_col: str = "polled_at",
                        earliest: bool = True) -> DataFrame:
    """All rows of each key at its earliest (or latest) ``time_col``.

    The extreme is a partial aggregate per key, joined back on the key and the
    time, so a key with a very large group costs a hash aggregate and an
    equi-join (which AQE splits when skewed), never one task sorting it all.
    """
    agg = F.min(time_col) if earliest else F.max(time_col)
    marks = df.groupBy(*keys).agg(agg.alias("_mark"))
    cond = [df[k].eqNullSafe(marks[k]) for k in keys] + [df[time_col] == marks["_mark"]]
    return df.join(marks, cond, "left_semi")


def rows_at_global_latest(df: DataFrame, time_col: str = "polled_at") -> DataFrame:
    """All rows at the single newest ``time_col`` of the whole table.

    The maximum is a scalar subquery (a partial then a one-row final aggregate,
    computed once); the rows are then filtered against it, with no join.
    """
    return df.where(F.col(time_col) == df.agg(F.max(time_col)).scalar())


def distinct_rows(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeats. When ``keys`` determine the whole row, de-duplicate on them."""
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()
