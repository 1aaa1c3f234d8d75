"""Today's fixtures set against past matches, and a test of the scoring model on the past.

- ``double_chance_backtest`` scores past matches with what was known the day
  before, so the home-or-draw model can be compared with the market.
- ``halftime_over15_board`` shows the half-time tables to matches that are
  scoreless for the home side at the break.
- ``home_away_form`` sets a home side's home games against the visitors' away games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.codes import DEFAULT_AS_OF, DONE, EXCLUDED_LEAGUES, as_of_date
from pitchside.functions.outcomes import yes_no
from pitchside.functions.pricing import round_price_1dp
from pitchside.operators.dims import bounded_broadcast
from pitchside.operators.fixtures import current_fixtures
from pitchside.operators.frequency import conditional_frequency
from pitchside.operators.odds import bookmaker_fallback
from pitchside.plans.boards import todays_fixtures
from pitchside.plans.form import (PAIRS_CTE, RESEARCH_CTE, home_away_pairs, research_panel_from_tables,
                                  team_games, team_games_cte)
from pitchside.sources.tables import read_table


# ---- the home-or-draw model on matches it had not seen ------------------------------------------

def double_chance_backtest(panel: DataFrame, as_of: str = DEFAULT_AS_OF, test_days: int = 30) -> DataFrame:
    """Home-or-draw chance of past priced matches from the matches of earlier days only.

    Each form cell (home points, home-minus-away gap) is counted per day and
    summed over the days before, so a result never reaches its own day or an
    earlier one. The daily table is bounded by cells and days and is broadcast
    after a size check.
    """
    pairs = home_away_pairs(panel, "inner").withColumn("day", F.to_date("fixture_date"))
    cell = ["home_pts", "pts_diff"]
    before = Window.partitionBy(*cell).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = pairs.groupBy(*cell, "day").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("result") == "L").alias("lost"))
    known = bounded_broadcast(known.select(
        *[F.col(c).alias(f"_{c}") for c in [*cell, "day"]],
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_cell"), F.sum("lost").over(before).alias("n_lost")))
    tested = pairs.where((F.col("day") >= F.date_sub(as_of_date(as_of), test_days)) & (F.col("day") < as_of_date(as_of))
                         & F.col("away_price").isNotNull())
    same_cell = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cell] + [F.col("day") == F.col("_day")]
    model = F.when(F.col("n_lost") > 0, 1 - F.col("n_lost") / F.col("n_cell"))
    market = 1 - F.try_divide(F.lit(1.0), F.col("away_price").cast("double"))
    return tested.join(known, same_cell).select(
        "fixture_id", "home_pts", "pts_diff", "n_cell", model.alias("calc_ratio_1x"), market.alias("odds_prob_1x"),
        (model - market).alias("prob_diff"), (F.col("result") != "L").alias("hit_1x"))


def backtest_errors(tested: DataFrame) -> DataFrame:
    """Mean squared error of the model's and the market's chance, over the matches that have both."""
    hit = F.col("hit_1x").cast("double")
    return tested.where(F.col("prob_diff").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("calc_ratio_1x") - hit) ** 2).alias("model_error"),
        F.avg((F.col("odds_prob_1x") - hit) ** 2).alias("market_error"))


def double_chance_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The home-or-draw model tested on the priced matches of the last 30 days."""
    return double_chance_backtest(research_panel_from_tables(spark, base_dir))


# ---- over 1.5 goals after a scoreless half for the home side ------------------------------------

def over15_by_halftime_and_price(panel: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """P(over 1.5 | opponent led by exactly one, home price) for home sides scoreless at half time.

    Only matches before ``as_of``'s date with a known final score count.
    """
    goals = F.col("goals_for") + F.col("goals_against")
    rows = panel.where((F.col("game_place") == "H") & (F.col("ht_for") == 0) & F.col("ht_against").isNotNull()
                       & (F.to_date("fixture_date") < as_of_date(as_of)) & goals.isNotNull())
    rows = rows.select(yes_no(F.col("ht_against") == 1).alias("opp_ht_one"), "home_price_1dp",
                       yes_no(goals > 1).alias("over_1_5"))
    return conditional_frequency(rows, ["opp_ht_one", "home_price_1dp"], ["over_1_5"])


def halftime_over15_board(table: DataFrame, current: DataFrame, stored_odds: DataFrame,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Today's matches with the home side scoreless at half time, and their chance of over 1.5 goals.

    ``over_1_5`` is what happened; it stays null until the match has finished with a score.
    """
    chances = bounded_broadcast(table.groupBy(
        F.col("opp_ht_one").alias("_one"), F.col("home_price_1dp").alias("_price")).agg(
        F.sum("n").alias("n_given"), F.sum(F.when(F.col("over_1_5") == "Y", F.col("n")).otherwise(0)).alias("n_over")))
    prices = stored_odds.select("fixture_id", round_price_1dp(F.col("home")).alias("home_price_1dp"))
    goals = F.col("goals_home") + F.col("goals_away")
    matches = todays_fixtures(current, as_of).where(
        F.col("fixture_status_short").isin("HT", "2H", *DONE) & (F.col("score_halftime_home") == 0)
        & F.col("score_halftime_away").isNotNull()).select(
        "fixture_id", yes_no(F.col("score_halftime_away") == 1).alias("opp_ht_one"),
        F.when(F.col("fixture_status_short").isin(*DONE) & goals.isNotNull(), yes_no(goals > 1)).alias("over_1_5"))
    group = (F.col("opp_ht_one") == F.col("_one")) & F.col("home_price_1dp").eqNullSafe(F.col("_price"))
    return matches.join(prices, "fixture_id", "left").join(chances, group, "left").select(
        "fixture_id", "opp_ht_one", "home_price_1dp", F.coalesce("n_given", F.lit(0)).alias("n_given"),
        (F.col("n_over") / F.col("n_given")).alias("ratio"), "over_1_5")


def halftime_over15_board_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance of over 1.5 goals for today's matches with the home side scoreless at half time."""
    current = current_fixtures(read_table(spark, base_dir, "fixtures"))
    table = over15_by_halftime_and_price(research_panel_from_tables(spark, base_dir)).persist()
    return halftime_over15_board(table, current, bookmaker_fallback(read_table(spark, base_dir, "match_odds")))


# ---- home games against away games --------------------------------------------------------------

def games_per_site(current: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    """Finished team-games before today, numbered per team separately at home and away (1 = newest)."""
    newest = Window.partitionBy("team_id", "game_place").orderBy(F.desc("fixture_date"), F.desc("fixture_id"))
    return team_games(current, as_of, days).where(F.to_date("fixture_date") < as_of_date(as_of)).withColumn(
        "games_order_per_site", F.row_number().over(newest))


def home_away_form(games: DataFrame, current: DataFrame, as_of: str = DEFAULT_AS_OF, last_n: int = 3) -> DataFrame:
    """Each fixture today with the home side's last home games and the away side's last away games summed."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("int")
    form = games.where(F.col("games_order_per_site") <= last_n).groupBy("team_id", "game_place").agg(
        F.count(F.lit(1)).cast("int").alias("games"), total("pts").alias("pts"),
        total("goals_for").alias("scored"), total("goals_against").alias("conceded"))
    sums = ["games", "pts", "scored", "conceded"]
    out = todays_fixtures(current, as_of).where(~F.col("league_id").isin(*EXCLUDED_LEAGUES)).select(
        "fixture_id", F.col("teams_home_id").alias("home_team_id"), F.col("teams_away_id").alias("away_team_id"))
    for side, place in (("home", "H"), ("away", "A")):
        own = form.where(F.col("game_place") == place).select(
            F.col("team_id").alias(f"{side}_team_id"), *[F.col(c).alias(f"{side}_{c}") for c in sums])
        out = out.join(own, f"{side}_team_id", "left")
    return out.select("fixture_id", "home_team_id", "away_team_id", *[
        F.coalesce(f"{side}_{c}", F.lit(0)).alias(f"{side}_{c}") for side in ("home", "away") for c in sums])


def home_away_form_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last three home games of today's home sides against the visitors' last three away games."""
    current = current_fixtures(read_table(spark, base_dir, "fixtures"))
    return home_away_form(games_per_site(current), current)


# ---- DuckDB reference text, used by the tests -------------------------------------------------

DOUBLE_CHANCE_BACKTEST_SQL = "WITH " + PAIRS_CTE + """,
dated AS (SELECT p.*, CAST(c.fixture_date AS DATE) AS day, o.away FROM pairs p
          JOIN cur c USING (fixture_id) LEFT JOIN odds o USING (fixture_id)),
scored AS (
  SELECT t.fixture_id, t.home_pts, t.pts_diff, t.away, t.result, count(e.fixture_id) AS n_cell,
         count(e.fixture_id) FILTER (e.result = 'L') AS lost
  FROM dated t LEFT JOIN dated e ON e.day < t.day AND e.home_pts IS NOT DISTINCT FROM t.home_pts
                                AND e.pts_diff IS NOT DISTINCT FROM t.pts_diff
  WHERE t.away IS NOT NULL AND t.day BETWEEN DATE '2025-05-01' AND DATE '2025-05-30'
  GROUP BY ALL),
chances AS (SELECT *, CASE WHEN lost > 0 THEN 1 - lost / n_cell END AS m, 1 - 1 / away::DOUBLE AS o FROM scored)
SELECT fixture_id, home_pts, pts_diff, n_cell, m AS calc_ratio_1x, o AS odds_prob_1x, m - o AS prob_diff,
       result <> 'L' AS hit_1x FROM chances
"""

HALFTIME_OVER15_BOARD_SQL = "WITH " + RESEARCH_CTE + """,
past AS (SELECT CASE WHEN ht_against = 1 THEN 'Y' ELSE 'N' END AS one, home_price_1dp AS price,
                goals_for + goals_against > 1 AS is_over
         FROM rp WHERE game_place = 'H' AND ht_for = 0 AND ht_against IS NOT NULL
           AND fixture_date < TIMESTAMP '2025-05-31' AND goals_for + goals_against IS NOT NULL),
today AS (SELECT c.fixture_id, CASE WHEN score_halftime_away = 1 THEN 'Y' ELSE 'N' END AS opp_ht_one,
                 CAST(round(o.home, 1) AS DECIMAL(8, 1)) AS home_price_1dp,
                 CASE WHEN fixture_status_short IN ('FT', 'AET', 'PEN') THEN
                   CASE WHEN goals_home + goals_away > 1 THEN 'Y' WHEN goals_home + goals_away <= 1 THEN 'N' END
                 END AS over_1_5
          FROM cur c LEFT JOIN odds o USING (fixture_id)
          WHERE CAST(fixture_date AS DATE) = DATE '2025-05-31' AND score_halftime_home = 0
            AND score_halftime_away IS NOT NULL AND fixture_status_short IN ('HT', '2H', 'FT', 'AET', 'PEN'))
SELECT fixture_id, opp_ht_one, home_price_1dp, count(p.one) AS n_given, avg(is_over::INT) AS ratio, over_1_5
FROM today t LEFT JOIN past p ON p.one = t.opp_ht_one AND p.price IS NOT DISTINCT FROM t.home_price_1dp
GROUP BY ALL
"""

HOME_AWAY_FORM_SQL = "WITH " + team_games_cte(60) + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY team_id, game_place
                                          ORDER BY fixture_date DESC, fixture_id DESC) AS number
             FROM tg WHERE fixture_date < TIMESTAMP '2025-05-31'),
sums AS (SELECT team_id, game_place, count(*) AS games, sum(pts) AS pts, sum(goals_for) AS scored,
                sum(goals_against) AS conceded FROM numbered WHERE number <= 3 GROUP BY ALL)
SELECT fixture_id, teams_home_id AS home_team_id, teams_away_id AS away_team_id,
       coalesce(h.games, 0)::INT AS home_games, coalesce(h.pts, 0)::INT AS home_pts,
       coalesce(h.scored, 0)::INT AS home_scored, coalesce(h.conceded, 0)::INT AS home_conceded,
       coalesce(a.games, 0)::INT AS away_games, coalesce(a.pts, 0)::INT AS away_pts,
       coalesce(a.scored, 0)::INT AS away_scored, coalesce(a.conceded, 0)::INT AS away_conceded
FROM cur LEFT JOIN sums h ON h.team_id = teams_home_id AND h.game_place = 'H'
         LEFT JOIN sums a ON a.team_id = teams_away_id AND a.game_place = 'A'
WHERE CAST(cur.fixture_date AS DATE) = DATE '2025-05-31' AND cur.league_id NOT IN (10, 666, 667)
"""
