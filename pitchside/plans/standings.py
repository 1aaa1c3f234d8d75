"""League tables as they stood before each match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.codes import DEFAULT_AS_OF, EXCLUDED_LEAGUES
from pitchside.operators.fixtures import current_fixtures
from pitchside.plans.form import team_games, team_games_cte
from pitchside.sources.tables import read_table

STANDING_COLUMNS = ["fixture_id", "team_id", "game_place", "league_id", "played", "points", "goal_diff", "goals_scored", "rank"]


def standings_at_kickoff(current: DataFrame) -> DataFrame:
    """Both teams' place in their league's table before each fixture's day, so no later result is in it.

    A league's table has all teams of its fixtures, whatever they have played, on
    each day with a fixture: it grows with the league's days and teams. Sums over a day's games come
    first, so that a league with very many fixtures is small before it is ranked.
    A game with an unknown score counts as a goalless draw.
    """
    matches = current.where(~F.col("league_id").isin(*EXCLUDED_LEAGUES)).select(
        "fixture_id", "league_id", F.to_date("fixture_date").alias("day"), F.inline(F.array(
            F.struct(F.lit("H").alias("game_place"), F.col("teams_home_id").alias("team_id")),
            F.struct(F.lit("A").alias("game_place"), F.col("teams_away_id").alias("team_id")))))
    known = F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()
    goals = lambda value: F.sum(F.when(known, value).otherwise(0))
    days = team_games(current, DEFAULT_AS_OF, None).groupBy("league_id", F.to_date("fixture_date").alias("day"), "team_id").agg(
        F.count("*").alias("played"), F.sum("pts").alias("points"),
        goals(F.col("goals_for") - F.col("goals_against")).alias("goal_diff"), goals(F.col("goals_for")).alias("goals_scored"))
    table = (matches.select("league_id", "day").distinct().join(matches.select("league_id", "team_id").distinct(), "league_id")
             .join(days, ["league_id", "day", "team_id"], "left"))
    earlier = Window.partitionBy("league_id", "team_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = ["played", "points", "goal_diff", "goals_scored"]
    table = table.select("league_id", "day", "team_id", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("int").alias(c) for c in sums])
    best_first = Window.partitionBy("league_id", "day").orderBy(*[F.desc(c) for c in sums[1:]])
    return matches.join(table.withColumn("rank", F.rank().over(best_first)), ["league_id", "day", "team_id"]).select(*STANDING_COLUMNS)


def standings_at_kickoff_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """League position, points and goal difference of both teams before every match."""
    return standings_at_kickoff(current_fixtures(read_table(spark, base_dir, "fixtures")))


STANDINGS_AT_KICKOFF_SQL = "WITH " + team_games_cte(None) + """,
m AS (
  SELECT fixture_id, league_id, CAST(fixture_date AS DATE) AS day, 'H' AS game_place, teams_home_id AS team_id
  FROM cur WHERE league_id NOT IN (10, 666, 667)
  UNION ALL
  SELECT fixture_id, league_id, CAST(fixture_date AS DATE), 'A', teams_away_id
  FROM cur WHERE league_id NOT IN (10, 666, 667)),
days AS (SELECT DISTINCT league_id, day FROM m),
teams AS (SELECT DISTINCT league_id, team_id FROM m),
standing AS (
  SELECT d.league_id, d.day, t.team_id, count(g.team_id) AS played, coalesce(sum(g.pts), 0) AS points,
         coalesce(sum(g.goals_for - g.goals_against), 0) AS goal_diff,
         coalesce(sum(CASE WHEN g.goals_against IS NOT NULL THEN g.goals_for END), 0) AS goals_scored
  FROM days d JOIN teams t USING (league_id)
  LEFT JOIN tg g ON g.league_id = d.league_id AND g.team_id = t.team_id AND CAST(g.fixture_date AS DATE) < d.day
  GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY league_id, day
                                  ORDER BY points DESC, goal_diff DESC, goals_scored DESC) AS rank FROM standing)
SELECT m.fixture_id, m.team_id, m.game_place, m.league_id, r.played, r.points, r.goal_diff, r.goals_scored, r.rank
FROM m JOIN ranked r USING (league_id, day, team_id)
"""
