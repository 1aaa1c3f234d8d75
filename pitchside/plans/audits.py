"""Checks on what is stored: scores that disagree, and days to load again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.codes import DONE
from pitchside.operators.dims import bounded_broadcast
from pitchside.operators.fixtures import current_fixtures, first_load_events
from pitchside.operators.keyed import latest_per_key, nth_per_key
from pitchside.sources.tables import read_table


def _differs(home: str, away: str):
    """Whether a score differs from the stored one; null when either is incomplete."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ("goals_home", "goals_away", home, away)])
    return F.when(complete, (F.col("goals_home") != F.col(home)) | (F.col("goals_away") != F.col(away)))


def reconcile_final_scores(fixtures: DataFrame, match_events: DataFrame, score_snapshots: DataFrame) -> DataFrame:
    """Each finished match's score beside its first finished load, its incidents and its last live poll.

    Incidents come from the fixture's first load; a goal not scored by the home
    team counts for the away side. Every source is cut to one row per fixture
    before it is joined.
    """
    final = current_fixtures(fixtures).where(F.col("fixture_status_short").isin(*DONE)).select(
        "fixture_id", "teams_home_id", "goals_home", "goals_away")
    first = nth_per_key(fixtures.where(F.col("fixture_status_short").isin(*DONE)), ["fixture_id"], ["polled_at"]).select(
        "fixture_id", F.col("goals_home").alias("first_home"), F.col("goals_away").alias("first_away"))
    at_home = F.coalesce(F.col("team_id") == F.col("teams_home_id"), F.lit(False))
    goal = F.col("type") == "Goal"
    counted = first_load_events(match_events).join(final.select("fixture_id", "teams_home_id"), "fixture_id").groupBy(
        "fixture_id").agg(F.count_if(goal & at_home).cast("int").alias("event_home"),
                          F.count_if(goal & ~at_home).cast("int").alias("event_away"))
    live = latest_per_key(score_snapshots, ["fixture_id"]).select(
        "fixture_id", F.col("goals_home").alias("live_home"), F.col("goals_away").alias("live_away"))
    return (final.drop("teams_home_id").join(first, "fixture_id", "left").join(counted, "fixture_id", "left")
            .join(live, "fixture_id", "left").withColumns({
                "corrected": _differs("first_home", "first_away"),
                "events_differ": _differs("event_home", "event_away"),
                "live_differs": _differs("live_home", "live_away")}))


def to_review(reconciled: DataFrame) -> DataFrame:
    """The matches with at least one differing score."""
    return reconciled.where(F.greatest("corrected", "events_differ", "live_differs"))


def reconcile_final_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished matches with their scores from every source and what differs."""
    return reconcile_final_scores(*[read_table(spark, base_dir, t) for t in ("fixtures", "match_events",
                                                                             "score_snapshots")])


# Coverage flag of each kind of data that is loaded per fixture.
KIND_FLAGS = {"events": "cov_events", "lineups": "cov_lineups", "odds": "cov_odds", "statistics": "cov_statistics"}


def backfill_calendar(current: DataFrame, league_seasons: DataFrame, stored: dict[str, DataFrame],
                      start: str = "2024-08-01", end: str = "2025-05-30") -> DataFrame:
    """For each day and kind of data: fixtures, finished covered ones, those without data, whether to load again.

    ``stored`` maps a kind to its table. The tables are cut to one row per
    fixture and kind before the shuffle, so a fixture with many rows costs one.
    """
    kinds = reduce(DataFrame.unionByName, [table.select("fixture_id", F.lit(kind).alias("kind"))
                                           for kind, table in stored.items()])
    has = kinds.groupBy("fixture_id").agg(*[F.max(F.col("kind") == k).alias(f"has_{k}") for k in KIND_FLAGS])
    covered = bounded_broadcast(league_seasons.groupBy("league_id", F.col("season").alias("league_season")).agg(
        *[F.max(flag).alias(flag) for flag in KIND_FLAGS.values()]))
    day = F.to_date("fixture_date")
    fixtures = current.where(day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(
        "fixture_id", "league_id", "league_season", day.alias("day"), F.col("fixture_status_short").isin(*DONE).alias("done"))
    flags = F.array(*[F.struct(F.lit(k).alias("kind"), (F.col("done") & F.coalesce(flag, F.lit(False))).alias("covered"),
                               F.coalesce(f"has_{k}", F.lit(False)).alias("loaded")) for k, flag in KIND_FLAGS.items()])
    counts = (fixtures.join(covered, ["league_id", "league_season"], "left").join(has, "fixture_id", "left")
              .select("day", F.inline(flags)).groupBy("day", "kind").agg(
                  F.count(F.lit(1)).alias("n_fixtures"), F.count_if("covered").alias("n_covered"),
                  F.count_if(F.col("covered") & ~F.col("loaded")).alias("n_missing")))
    calendar = current.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")).select(
        "day", F.explode(F.array(*[F.lit(k) for k in KIND_FLAGS])).alias("kind"))
    return calendar.join(counts, ["day", "kind"], "left").fillna(0).withColumn(
        "to_load", (F.col("n_fixtures") == 0) | (F.col("n_missing") > 0))


def backfill_calendar_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is stored and missing for every day of the season, by kind of data."""
    tables = {"events": "match_events", "lineups": "lineups", "odds": "match_odds", "statistics": "stat_snapshots"}
    return backfill_calendar(current_fixtures(read_table(spark, base_dir, "fixtures")),
                             read_table(spark, base_dir, "league_seasons"),
                             {kind: read_table(spark, base_dir, table) for kind, table in tables.items()})


# ---- DuckDB reference text, used by the tests -------------------------------------------------

RECONCILE_FINAL_SCORES_SQL = """
WITH fin AS (SELECT * FROM (SELECT DISTINCT ON (fixture_id) * FROM fixtures ORDER BY fixture_id, polled_at DESC) c
             WHERE fixture_status_short IN ('FT', 'AET', 'PEN')),
f AS (SELECT DISTINCT ON (fixture_id) fixture_id, goals_home AS first_home, goals_away AS first_away
      FROM fixtures WHERE fixture_status_short IN ('FT', 'AET', 'PEN') ORDER BY fixture_id, polled_at),
inc AS (SELECT DISTINCT fixture_id, event_seq, team_id, type FROM match_events
        WHERE (fixture_id, polled_at) IN (SELECT (fixture_id, min(polled_at)) FROM match_events GROUP BY fixture_id)),
e AS (SELECT fixture_id, count(*) FILTER (type = 'Goal' AND team_id = teams_home_id)::INT AS event_home,
             count(*) FILTER (type = 'Goal' AND team_id <> teams_home_id)::INT AS event_away
      FROM inc JOIN fin USING (fixture_id) GROUP BY fixture_id),
l AS (SELECT DISTINCT ON (fixture_id) fixture_id, goals_home AS live_home, goals_away AS live_away
      FROM score_snapshots ORDER BY fixture_id, polled_at DESC)
SELECT fixture_id, goals_home, goals_away, first_home, first_away, event_home, event_away, live_home, live_away,
       CASE WHEN goals_home + goals_away + first_home + first_away IS NOT NULL
            THEN (goals_home, goals_away) <> (first_home, first_away) END AS corrected,
       CASE WHEN goals_home + goals_away + event_home + event_away IS NOT NULL
            THEN (goals_home, goals_away) <> (event_home, event_away) END AS events_differ,
       CASE WHEN goals_home + goals_away + live_home + live_away IS NOT NULL
            THEN (goals_home, goals_away) <> (live_home, live_away) END AS live_differs
FROM fin LEFT JOIN f USING (fixture_id) LEFT JOIN e USING (fixture_id) LEFT JOIN l USING (fixture_id)
"""

BACKFILL_CALENDAR_SQL = """
WITH cur AS (SELECT DISTINCT ON (fixture_id) * FROM fixtures ORDER BY fixture_id, polled_at DESC),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-08-01', DATE '2025-05-30', INTERVAL 1 DAY)) AS DATE) AS day),
kinds AS (SELECT unnest(['events', 'lineups', 'odds', 'statistics']) AS kind),
stored AS (SELECT DISTINCT fixture_id, 'events' AS kind FROM match_events
           UNION ALL SELECT DISTINCT fixture_id, 'lineups' FROM lineups
           UNION ALL SELECT DISTINCT fixture_id, 'odds' FROM match_odds
           UNION ALL SELECT DISTINCT fixture_id, 'statistics' FROM stat_snapshots),
flags AS (UNPIVOT (SELECT league_id, season, cov_events AS events, cov_lineups AS lineups, cov_odds AS odds,
                          cov_statistics AS statistics FROM league_seasons)
          ON events, lineups, odds, statistics INTO NAME kind VALUE flag),
per_fixture AS (
  SELECT CAST(fixture_date AS DATE) AS day, k.kind, s.fixture_id IS NULL AS missing,
         fixture_status_short IN ('FT', 'AET', 'PEN') AND coalesce(f.flag, false) AS covered
  FROM cur CROSS JOIN kinds k LEFT JOIN stored s ON s.fixture_id = cur.fixture_id AND s.kind = k.kind
  LEFT JOIN flags f ON f.league_id = cur.league_id AND f.season = cur.league_season AND f.kind = k.kind),
c AS (SELECT day, kind, count(covered) AS n_fixtures, count(*) FILTER (covered) AS n_covered,
             count(*) FILTER (covered AND missing) AS n_missing
      FROM days CROSS JOIN kinds LEFT JOIN per_fixture USING (day, kind) GROUP BY ALL)
SELECT *, n_fixtures = 0 OR n_missing > 0 AS to_load FROM c
"""
