"""Stored pre-match prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.operators.keyed import nth_per_key

# Bookmakers whose Match Winner prices are stored, in order of preference.
BOOKMAKER_PRIORITY = (4, 16, 6)


def bookmaker_rank(priority: Sequence[int] = BOOKMAKER_PRIORITY) -> Column:
    """The place of ``bookmaker_id`` in the order in which bookmakers are asked; 0 for others."""
    return F.array_position(F.array(*[F.lit(b) for b in priority]), F.col("bookmaker_id"))


def bookmaker_fallback(match_odds: DataFrame,
                       priority: Sequence[int] = BOOKMAKER_PRIORITY) -> DataFrame:
    """One stored price per fixture: the first quote loaded.

    Loads try the bookmakers in ``priority`` order and each fills only fixtures
    that still lack a price, so the stored quote is the one with the earliest
    ``polled_at``; at the same instant the earlier bookmaker in ``priority``
    wins. A later, different quote never replaces it. Other bookmakers are
    ignored; prices are copied with their nulls.
    """
    quotes = match_odds.where(F.col("bookmaker_id").isin(*priority))
    first = nth_per_key(quotes, ["fixture_id"], [F.col("polled_at").asc(), bookmaker_rank(priority).asc()], 1)
    return first.select("fixture_id", "league_id", "bookmaker_id", "home", "draw", "away",
                        "polled_at")


def unpriced_only(new_quotes: DataFrame, stored: DataFrame,
                  priority: Sequence[int] = BOOKMAKER_PRIORITY) -> DataFrame:
    """The rows to append to a stored price table: fallback choices for fixtures
    that have no stored price yet (an incremental, idempotent odds load)."""
    chosen = bookmaker_fallback(new_quotes, priority)
    return chosen.join(stored.select("fixture_id"), "fixture_id", "left_anti")


# DuckDB text of the stored-price choice, used as the reference in tests.
STORED_PRICE_SQL = """
SELECT fixture_id, league_id, bookmaker_id, home, draw, away, polled_at FROM (
  SELECT *, row_number() OVER (
      PARTITION BY fixture_id
      ORDER BY polled_at, CASE bookmaker_id WHEN 4 THEN 1 WHEN 16 THEN 2 ELSE 3 END) AS rn
  FROM match_odds WHERE bookmaker_id IN (4, 16, 6)) q
WHERE rn = 1
"""
