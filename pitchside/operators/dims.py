"""Joining small dimension and model tables: broadcast only behind a size check.

League seasons, country rankings, coverage lists and fitted model tables are
bounded by their key domains (leagues, countries, form cells), not by the
size of the logs they are joined to. Broadcasting them keeps the large side
of a join where it is, with no shuffle. The bound is still checked at run
time: one small job counts at most ``max_rows + 1`` rows of the dimension
(the limit stops the count there), and a dimension over the bound is joined
as an ordinary table, leaving the planner and AQE to pick a shuffle join.

The outcome is remembered per application and per dimension plan (compared
with ``sameSemantics``), so a dimension that several plans of one session
join is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may hold to be broadcast. Dimensions here carry a few narrow
# columns, so this keeps a broadcast well under a few tens of megabytes.
MAX_BROADCAST_ROWS = 200_000

_checked: dict[tuple[str, int, int], list[tuple[DataFrame, bool]]] = {}


def within_rows(dim: DataFrame, max_rows: int) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows (counted once per session and plan)."""
    key = (dim.sparkSession.sparkContext.applicationId, dim.semanticHash(), max_rows)
    for seen, small in _checked.get(key, []):
        if seen.sameSemantics(dim):
            return small
    small = dim.limit(max_rows + 1).count() <= max_rows
    _checked.setdefault(key, []).append((dim, small))
    return small


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged."""
    if dim.isStreaming:
        return dim
    return F.broadcast(dim) if within_rows(dim, max_rows) else dim
