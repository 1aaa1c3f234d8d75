"""Streaming jobs over a folder of landed tables, run to the end of the input.

Each job streams one table from ``base_dir``, writes to a fresh sink and
checkpoint under the session's checkpoint root, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.fixtures import league_dim
from pitchside.operators.odds import STORED_PRICE_SQL, bookmaker_fallback
from pitchside.plans.alerts import favourite_losing
from pitchside.session import scratch_path
from pitchside.sources.sinks import read_latest
from pitchside.sources.tables import read_table
from pitchside.streaming.alerts import STREAM_ALERT_COLUMNS, on_change_writer, score_message
from pitchside.sources.ingest import LIVE_SCORE_COLUMNS
from pitchside.streaming.loads import (LIVE_STATE_COLUMNS, SQUAD_COLUMNS, first_loads_writer, first_prices_writer,
                                       first_squads_writer, live_scores_writer, live_state_writer,
                                       stored_first_loads, stored_first_prices, stored_first_squads)
from pitchside.streaming.runner import append_once_writer, run_available_now, table_stream
from pitchside.streaming.stats import stream_team_stats


def favourite_alerts_stream_job(spark: SparkSession, base_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert rows appended to an alerts log as score snapshots stream in."""
    root = scratch_path(spark, "alerts_stream")
    scores = table_stream(spark, base_dir, "score_snapshots", max_files_per_trigger)
    odds = bookmaker_fallback(read_table(spark, base_dir, "match_odds"))
    leagues = league_dim(read_table(spark, base_dir, "league_seasons"))
    write = append_once_writer(spark, f"{root}/alerts", ["fixture_id", "polled_at"], since="polled_at",
                               rows=lambda batch: favourite_losing(batch, odds, leagues).select(*STREAM_ALERT_COLUMNS))
    run_available_now(scores, None, f"{root}/checkpoint", foreach_batch=write)
    return spark.read.parquet(f"{root}/alerts")


def team_stats_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics responses cleaned and appended once each."""
    root = scratch_path(spark, "team_stats_stream")
    raw = table_stream(spark, base_dir, "feed_responses")
    stats = stream_team_stats(raw).select("fixture_id", "team_id", "polled_at", "shots_on_goal",
                                          "total_shots", "corner_kicks", "red_cards")
    run_available_now(stats, f"{root}/stats", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/stats")


def live_state_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest live poll, kept as a versioned state table."""
    root = scratch_path(spark, "live_state_stream")
    scores = table_stream(spark, base_dir, "score_snapshots")
    run_available_now(scores.select(*LIVE_STATE_COLUMNS), None, f"{root}/checkpoint",
                      foreach_batch=live_state_writer(spark, f"{root}/state"))
    state = read_latest(spark, f"{root}/state")
    if state is None:
        return spark.createDataFrame([], scores.select(*LIVE_STATE_COLUMNS).schema)
    return state


def live_scores_stream_job(spark: SparkSession, base_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Live score snapshots appended as fixtures responses land; the live set is
    refreshed beside them (``<root>/live``)."""
    root = scratch_path(spark, "live_scores_stream")
    raw = table_stream(spark, base_dir, "feed_responses", max_files_per_trigger)
    seasons = read_table(spark, base_dir, "league_seasons")
    run_available_now(raw, None, f"{root}/checkpoint",
                      foreach_batch=live_scores_writer(spark, seasons, f"{root}/scores", f"{root}/live"))
    return spark.read.parquet(f"{root}/scores").select(*LIVE_SCORE_COLUMNS)


def events_once_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents of each fixture's first load, kept while loads stream in."""
    root = scratch_path(spark, "events_once_stream")
    run_available_now(table_stream(spark, base_dir, "match_events"), None, f"{root}/checkpoint",
                      foreach_batch=first_loads_writer(spark, f"{root}/events"))
    return stored_first_loads(spark, f"{root}/events")


def odds_once_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One pre-match price for each fixture, its first; later quotes never replace it."""
    root = scratch_path(spark, "odds_once_stream")
    run_available_now(table_stream(spark, base_dir, "match_odds"), None, f"{root}/checkpoint",
                      foreach_batch=first_prices_writer(spark, f"{root}/odds"))
    return stored_first_prices(spark, f"{root}/odds")


def lineups_once_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squads of each fixture's first usable response; their coaches are stored beside them (``<root>/coaches``)."""
    root = scratch_path(spark, "lineups_once_stream")
    run_available_now(table_stream(spark, base_dir, "lineup_responses"), None, f"{root}/checkpoint",
                      foreach_batch=first_squads_writer(spark, f"{root}/squads", f"{root}/coaches"))
    return stored_first_squads(spark, f"{root}/squads").select(*SQUAD_COLUMNS)


def publish_on_change_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score messages emitted whenever a fixture's message text changes."""
    root = scratch_path(spark, "on_change_stream")
    scores = table_stream(spark, base_dir, "score_snapshots")
    run_available_now(scores.withColumn("text", score_message()), None, f"{root}/checkpoint",
                      foreach_batch=on_change_writer(spark, f"{root}/messages"))
    return spark.read.parquet(f"{root}/messages").select("fixture_id", "polled_at", "text")


# ---- DuckDB reference text of the final stored results, used by the tests ----------------------

def _alerts_subset_sql() -> str:
    from pitchside.plans.alerts import FAVOURITE_LOSING_SQL
    return ("SELECT fixture_id, polled_at, who_fav, goals_home, goals_away, prc_home, prc_away "
            "FROM (" + FAVOURITE_LOSING_SQL + ") a")


STREAM_FAVOURITE_ALERTS_SQL = _alerts_subset_sql()

STREAM_LIVE_STATE_SQL = """
SELECT DISTINCT ON (fixture_id) fixture_id, league_id, polled_at, status_short, status_elapsed,
       goals_home, goals_away
FROM score_snapshots WHERE polled_at = (SELECT max(polled_at) FROM score_snapshots)
"""

STREAM_LOAD_ODDS_ONCE_SQL = STORED_PRICE_SQL

STREAM_LOAD_EVENTS_ONCE_SQL = """
SELECT DISTINCT ON (m.fixture_id, m.event_seq) m.fixture_id, m.event_seq, m.time_elapsed,
       m.time_extra, m.team_id, m.player_id, m.type, m.detail, m.polled_at
FROM match_events m
JOIN (SELECT fixture_id, min(polled_at) AS p FROM match_events GROUP BY fixture_id) f
  ON f.fixture_id = m.fixture_id AND f.p = m.polled_at
"""
