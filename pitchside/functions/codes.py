"""Status codes, league exclusions and the analysis clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixture status codes of a match in play, and of a finished match.
LIVE = ("1H", "HT", "2H")
DONE = ("FT", "AET", "PEN")
# Friendly competitions left out of alerts and form: league ids 10, 666, 667.
EXCLUDED_LEAGUES = (10, 666, 667)

# The default analysis instant: the state of the feed data set is as of this
# UTC wall-clock time. Every plan takes ``as_of`` instead of reading a clock.
DEFAULT_AS_OF = "2025-05-31 18:00:00"

# Event-time column added to streamed polls (the poll time as a UTC instant).
EVENT_TS = "_event_ts"


def as_of_ts(as_of: str) -> Column:
    """The analysis instant as a zone-less timestamp literal (stored instants are UTC)."""
    return F.lit(as_of).cast("timestamp_ntz")


def as_of_date(as_of: str) -> Column:
    """The calendar date of the analysis instant."""
    return F.to_date(as_of_ts(as_of))


def on_or_after_days_before(ts_col: Column, as_of: str, days: int | None) -> Column:
    """``date(ts) >= date(as_of) - days``; always true when ``days`` is None."""
    if days is None:
        return F.lit(True)
    return F.to_date(ts_col) >= F.date_sub(as_of_date(as_of), days)
