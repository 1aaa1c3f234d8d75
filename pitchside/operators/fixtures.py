"""Current fixture rows, team-games and league dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.codes import (DEFAULT_AS_OF, DONE, EXCLUDED_LEAGUES, as_of_date,
                                       on_or_after_days_before)
from pitchside.operators.dims import bounded_broadcast
from pitchside.operators.keyed import latest_per_key, rows_at_key_extreme


def current_fixtures(fixtures: DataFrame) -> DataFrame:
    """One row per fixture: its row from the newest load (greatest ``polled_at``)."""
    return latest_per_key(fixtures, ["fixture_id"], "polled_at")


def first_load_events(match_events: DataFrame) -> DataFrame:
    """Incidents of each fixture from its earliest load only, exact repeats once.

    Later reloads of a fixture, even if they differ, are ignored; rows equal on
    (fixture_id, event_seq, polled_at) are copies.
    """
    first = rows_at_key_extreme(match_events, ["fixture_id"], "polled_at", earliest=True)
    return first.dropDuplicates(["fixture_id", "event_seq", "polled_at"])


def finished_fixtures(current: DataFrame, as_of: str, days: int | None,
                      exclude_leagues: bool = True) -> DataFrame:
    """Current rows that finished (FT/AET/PEN), optionally outside friendlies, dated recently."""
    cond = F.col("fixture_status_short").isin(*DONE) & on_or_after_days_before(
        F.col("fixture_date"), as_of, days)
    if exclude_leagues:
        cond = cond & ~F.col("league_id").isin(*EXCLUDED_LEAGUES)
    return current.where(cond)


def latest_known(value: str | Column, order: str) -> Column:
    """The value at the greatest ``order`` among rows where the value is not null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.max_by(v, F.when(v.isNotNull(), F.col(order)))


def league_dim(league_seasons: DataFrame) -> DataFrame:
    """One row per league with attributes from its latest season (for each
    attribute, the latest season that states it).

    league_seasons holds a fixed number of rows per league (one per season), so
    this table is bounded by the number of leagues. It is marked for broadcast
    after a size check (``operators.dims.bounded_broadcast``); the mark survives
    later column selections, so joins that select from this dimension
    broadcast it without counting it again.
    """
    cols = ["league_level", "h_tag", "country_code", "league_type", "league_name", "country_name"]
    return bounded_broadcast(league_seasons.groupBy("league_id").agg(
        *[latest_known(c, "season").alias(c) for c in cols]))


def country_dim(country_info: DataFrame) -> DataFrame:
    """One row per country code with its continent, sub-region and confederation
    from the latest ranking date that states each (bounded by the number of
    countries; marked for broadcast after a size check, like ``league_dim``)."""
    cols = ["continent", "sub_region", "confederation", "fifa_rank"]
    return bounded_broadcast(country_info.groupBy("country_code").agg(
        *[latest_known(c, "rank_date").alias(c) for c in cols]))


def league_tiers(league_seasons: DataFrame, as_of: str = DEFAULT_AS_OF,
                 grace_days: int = 21) -> DataFrame:
    """One tier per league: its level as text, else its type ('League', 'Cup').

    Only seasons ending no earlier than ``grace_days`` before ``as_of`` count;
    when two such seasons are open, the latest season decides. Leagues with no
    such season have no row.
    """
    tier = F.coalesce(F.col("league_level").cast("string"), F.col("league_type"))
    recent = league_seasons.where(F.col("season_end") >= F.date_sub(as_of_date(as_of), grace_days))
    return bounded_broadcast(
        recent.groupBy("league_id").agg(latest_known(tier, "season").alias("league_tier")))


def country_ranking(country_info: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each country's FIFA rank and confederation at its latest ranking on or before ``as_of``."""
    known = country_info.where(F.col("rank_date") <= as_of_date(as_of))
    return bounded_broadcast(known.groupBy("country_code").agg(
        latest_known("fifa_rank", "rank_date").alias("fifa_rank"),
        latest_known("confederation", "rank_date").alias("confederation")))
