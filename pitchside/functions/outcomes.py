"""Result codes, flags and counting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yes_no(cond: Column) -> Column:
    """A boolean test as the stored 'Y'/'N' flag (a null test gives 'N')."""
    return F.when(cond, "Y").otherwise("N")


def count_where(cond: Column) -> Column:
    """Number of rows meeting a test, as bigint."""
    return F.count_if(cond).cast("bigint")


def zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def result_code(goals_for: Column, goals_against: Column) -> Column:
    """'W', 'L', else 'D' (a null score falls through to 'D', as a CASE's ELSE)."""
    return (F.when(goals_for > goals_against, "W")
            .when(goals_for < goals_against, "L").otherwise("D"))


def points(result: Column) -> Column:
    """3 for a win, 1 for a draw, 0 for a loss."""
    return F.when(result == "W", 3).when(result == "D", 1).when(result == "L", 0)


def minute_bucket_stop(minute: Column, width: int = 5) -> Column:
    """Right-closed bucket end: ceil(minute / width) * width (1-5 give 5, 46 gives 50)."""
    return (F.ceil(minute / F.lit(width)) * F.lit(width)).cast("int")
