"""Ordered per-group frames: ordinals, lags, guarded rolling sums, forward fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def team_window(order_desc: bool = False, team: str = "team_id"):
    """Each team's games in kick-off order, fixture id breaking ties."""
    if order_desc:
        return Window.partitionBy(team).orderBy(F.col("fixture_date").desc(),
                                                F.col("fixture_id").desc())
    return Window.partitionBy(team).orderBy("fixture_date", "fixture_id")


def guarded_previous_sum(col: str, w, n: int) -> Column:
    """Sum of ``col`` over the previous ``n`` rows of the window, null unless all
    ``n`` rows exist and are non-null."""
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(F.col(col)).over(frame) == n, F.sum(col).over(frame)).cast("int")


def previous_results_text(col: str, w, n: int = 3) -> Column:
    """The previous ``n`` values joined newest first, 'NA' for each missing one."""
    return F.concat(*[F.coalesce(F.lag(col, i).over(w), F.lit("NA")) for i in range(1, n + 1)])


def whole_hours_days(later: Column, earlier: Column) -> Column:
    """Whole hours between two instants / 24, rounded to 1 decimal (85 h 59 min gives 3.5)."""
    hours = F.timestamp_diff("HOUR", earlier, later)
    return F.round(hours / F.lit(24.0), 1)


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                 initial=0) -> DataFrame:
    """Carry the last non-null value of each column forward within a group,
    starting from ``initial`` before the first value."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.coalesce(F.last(c, ignorenulls=True).over(w), F.lit(initial))
                           for c in cols})


def cumulative_rate(cells: DataFrame, keys: Sequence[str], order: Sequence[str],
                    hits: str = "hits", trials: str = "trials") -> DataFrame:
    """Running hits, trials and hit rate within each key group in the given order."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (cells.withColumn("hits_cum", F.sum(hits).over(w))
            .withColumn("trials_cum", F.sum(trials).over(w))
            .withColumn("ratio_cum", F.col("hits_cum") / F.col("trials_cum")))
