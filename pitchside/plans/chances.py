"""What the live alerts are worth: the chance of another goal, and the return of backing the losing favourite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.codes import DEFAULT_AS_OF, DONE, LIVE, as_of_date, as_of_ts
from pitchside.operators.dims import bounded_broadcast
from pitchside.operators.fixtures import current_fixtures
from pitchside.plans.alerts import SETTLED_CTE, settled_from_tables
from pitchside.sources.ingest import ingest_live_odds
from pitchside.sources.tables import read_table

#: How many polls at the overall rate a cell of the goal table starts with.
PRIOR_POLLS = 20


def live_polls(scores: DataFrame, current: DataFrame) -> DataFrame:
    """Each live poll once, with its cell (half, minutes, goals so far) and whether a goal followed.

    The latter is null while the match is not finished or a score is unknown.
    """
    ends = current.where(F.col("fixture_status_short").isin(*DONE)).select(
        "fixture_id", (F.col("goals_home") + F.col("goals_away")).alias("final_goals"))
    goals = F.col("goals_home") + F.col("goals_away")
    return (scores.where(F.col("status_short").isin(*LIVE))
            .select("fixture_id", "polled_at", "fixture_date", "status_short",
                    F.floor(F.least("status_elapsed", F.lit(120)) / 5).alias("minutes"), F.least(goals, F.lit(4)).alias("goals"),
                    goals.alias("goals_now")).dropDuplicates(["fixture_id", "polled_at"])
            .join(ends, "fixture_id", "left").withColumn("goal_follows", F.col("final_goals") > F.col("goals_now"))
            .drop("final_goals", "goals_now"))


CELL = ["status_short", "minutes", "goals"]


def goal_table(polls: DataFrame) -> DataFrame:
    """The chance that another goal follows in each cell, drawn towards the overall rate where polls are few.

    The row with all cells null is that rate. Chances lie strictly between 0 and 1.
    """
    known = polls.where(F.col("goal_follows").isNotNull())
    count, hits = F.count("*"), F.count_if("goal_follows")
    rate = (hits + 1) / (count + 2)
    overall = known.agg(rate.alias("rate"))
    cells = known.where(F.col("minutes").isNotNull() & F.col("goals").isNotNull()).groupBy(*CELL).agg(
        ((hits + PRIOR_POLLS * overall.scalar()) / (count + PRIOR_POLLS)).alias("chance"))
    return cells.unionByName(overall.select(F.col("rate").alias("chance")), allowMissingColumns=True)


def with_chance(polls: DataFrame, table: DataFrame) -> DataFrame:
    """Adds to each poll the chance of its cell in ``table``, or the overall rate where the cell is unknown."""
    rate = table.where(F.col("status_short").isNull()).select("chance").scalar()
    cells = bounded_broadcast(table.where(F.col("status_short").isNotNull()).withColumnRenamed("chance", "cell_chance"))
    return polls.join(cells, CELL, "left").withColumn("chance", F.coalesce("cell_chance", rate)).drop("cell_chance")


def log_losses(polls: DataFrame) -> DataFrame:
    """One row: tested polls and the mean log loss of their chances, beside that of always giving ``constant``."""
    loss = lambda chance: F.avg(-F.log(F.when(F.col("goal_follows"), chance).otherwise(1 - chance)))
    return polls.where(F.col("goal_follows").isNotNull()).agg(
        F.count("*").alias("n"), loss(F.col("chance")).alias("model_loss"), loss(F.col("constant")).alias("constant_loss"))


def goal_polls_from_tables(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                           test_days: int = 30) -> tuple[DataFrame, DataFrame]:
    """Live polls of matches before the last ``test_days``, to learn from, and those since."""
    polls = live_polls(read_table(spark, base_dir, "score_snapshots"), current_fixtures(read_table(spark, base_dir, "fixtures")))
    start = F.date_sub(as_of_date(as_of), test_days)
    day = F.to_date("fixture_date")
    return polls.where(day < start), polls.where((day >= start) & (F.col("fixture_date") <= as_of_ts(as_of)))


def next_goal_chance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that another goal follows for every live poll of the last 30 days, learned from matches before."""
    before, since = goal_polls_from_tables(spark, base_dir)
    return with_chance(since, goal_table(before)).select("fixture_id", "polled_at", "chance", "goal_follows")


def alert_returns(picks: DataFrame, prices: DataFrame, current: DataFrame) -> DataFrame:
    """What a stake of 1 on each pick's favourite earned at the first in-play price offered after its alert.

    Of several prices at that instant the lowest counts. The bet is on the score
    after normal time. Picks without a price or a score have nulls.
    """
    side = F.when(F.col("selection") == "Home", "H").when(F.col("selection") == "Away", "A")
    offered = prices.where((F.col("market") == "Fulltime Result") & F.col("price").isNotNull() & ~F.coalesce("suspended", F.lit(False))).select(
        "fixture_id", side.alias("who_fav"), F.struct(F.col("polled_at").alias("priced_at"), "price").alias("bet"))
    bets = (picks.join(offered, ["fixture_id", "who_fav"]).where(F.col("bet.priced_at") >= F.col("alert_polled_at"))
            .groupBy("fixture_id").agg(F.min("bet").alias("bet")))
    home, away = F.col("score_fulltime_home"), F.col("score_fulltime_away")
    won = F.when(F.col("who_fav") == "H", home > away).otherwise(away > home)
    return (picks.join(bets, "fixture_id", "left").join(current.select("fixture_id", home, away), "fixture_id", "left")
            .select("fixture_id", "alert_polled_at", "who_fav", "bet.priced_at", F.col("bet.price").cast("decimal(8,3)").alias("price"),
                    won.alias("won"))
            .withColumn("profit", F.when(F.col("won"), F.col("price") - 1).when(F.col("won").isNotNull() & F.col("price").isNotNull(), -1)
                        .cast("decimal(8,3)")))


def returns_by_side(returns: DataFrame) -> DataFrame:
    """Total stake and profit of the bets on home and on away favourites."""
    return returns.where(F.col("profit").isNotNull()).groupBy("who_fav").agg(F.count("*").alias("stake"), F.sum("profit").alias("profit"))


def alert_returns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return of backing the favourite after each settled pick's alert."""
    return alert_returns(settled_from_tables(spark, base_dir, days=None), ingest_live_odds(read_table(spark, base_dir, "live_odds_responses")),
                         current_fixtures(read_table(spark, base_dir, "fixtures")))


#: The same from ``settled`` picks, with the prices read out of the landed responses.
ALERT_RETURNS_SQL = "WITH " + SETTLED_CTE + """,
answers AS (SELECT polled_at, unnest(TRY_CAST(json_extract(body, '$.response') AS JSON[])) AS item FROM live_odds_responses
            WHERE json_valid(body) AND json_type(body, '$.response') = 'ARRAY'),
markets AS (SELECT polled_at, CAST(item->>'$.fixture.id' AS BIGINT) AS fixture_id, unnest(CAST(item->'$.odds' AS JSON[])) AS m FROM answers),
prices AS (
  SELECT polled_at, fixture_id, v->>'$.value' AS selection, TRY_CAST(v->>'$.odd' AS DECIMAL(8, 3)) AS price
  FROM (SELECT polled_at, fixture_id, unnest(CAST(m->'$.values' AS JSON[])) AS v FROM markets WHERE m->>'$.name' = 'Fulltime Result')
  WHERE coalesce(v->>'$.suspended', 'false') <> 'true'),
bets AS (
  SELECT DISTINCT ON (s.fixture_id) s.fixture_id, p.polled_at AS priced_at, p.price
  FROM settled s JOIN prices p ON p.fixture_id = s.fixture_id AND p.polled_at >= s.alert_polled_at AND p.price IS NOT NULL
   AND p.selection = CASE s.who_fav WHEN 'H' THEN 'Home' ELSE 'Away' END
  ORDER BY s.fixture_id, p.polled_at, p.price),
ends AS (SELECT DISTINCT ON (fixture_id) fixture_id, score_fulltime_home AS h, score_fulltime_away AS a FROM fixtures
         ORDER BY fixture_id, polled_at DESC),
done AS (
  SELECT s.fixture_id, s.alert_polled_at, s.who_fav, b.priced_at, b.price,
         CASE WHEN s.who_fav = 'H' THEN h > a ELSE a > h END AS won
  FROM settled s LEFT JOIN bets b USING (fixture_id) LEFT JOIN ends USING (fixture_id))
SELECT *, CAST(CASE WHEN won THEN price - 1 WHEN NOT won AND price IS NOT NULL THEN -1 END AS DECIMAL(8, 3)) AS profit FROM done
"""
