"""In-match sequences: goal order, running score, red cards, first-goal model.

Incidents come from each fixture's first load. Within a fixture they are
ordered by minute, stoppage minute (null first) and position in the load,
which makes every ordinal deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.codes import DEFAULT_AS_OF, DONE, LIVE, as_of_date
from pitchside.functions.outcomes import minute_bucket_stop
from pitchside.functions.pricing import round_price_1dp
from pitchside.operators.dims import bounded_broadcast
from pitchside.operators.fixtures import current_fixtures, first_load_events
from pitchside.operators.keyed import nth_per_key
from pitchside.operators.odds import bookmaker_fallback
from pitchside.operators.windows import cumulative_rate
from pitchside.plans.alerts import SETTLED_CTE, settled_from_tables
from pitchside.sources.tables import read_table


def event_window(partition: tuple[str, ...] = ("fixture_id",)):
    return Window.partitionBy(*partition).orderBy(
        F.col("time_elapsed").asc_nulls_first(), F.col("time_extra").asc_nulls_first(),
        F.col("event_seq").asc())


def goal_timeline(incidents: DataFrame, current: DataFrame) -> DataFrame:
    """Every goal with its match ordinal, side ordinal and the running score after it.

    The side is 'H' when the scorer's team is the fixture's home team, else 'A'
    (also when the fixture has no row).
    """
    homes = current.select("fixture_id", F.col("teams_home_id").alias("_home_id"))
    goals = (incidents.where(F.col("type") == "Goal").join(homes, "fixture_id", "left")
             .withColumn("side", F.when(F.col("team_id") == F.col("_home_id"), "H").otherwise("A")))
    w = event_window()
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    out = goals.withColumns({
        "goal_no": F.row_number().over(w).cast("int"),
        "side_no": F.row_number().over(event_window(("fixture_id", "side"))).cast("int"),
        "home_tally": F.sum(F.when(F.col("side") == "H", 1).otherwise(0)).over(running).cast("int"),
        "away_tally": F.sum(F.when(F.col("side") == "A", 1).otherwise(0)).over(running).cast("int"),
    })
    return out.withColumn("score_label", F.concat_ws("-", F.col("home_tally").cast("string"),
                                                     F.col("away_tally").cast("string")))


GOAL_COLUMNS = ["fixture_id", "event_seq", "time_elapsed", "time_extra", "side", "goal_no",
                "side_no", "home_tally", "away_tally", "score_label"]


def goals_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    incidents = first_load_events(read_table(spark, base_dir, "match_events"))
    cur = current_fixtures(read_table(spark, base_dir, "fixtures"))
    return goal_timeline(incidents, cur)


def goal_timeline_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every goal with ordinals and the running score."""
    return goals_from_tables(spark, base_dir).select(*GOAL_COLUMNS)


def goal_minute_histogram(goals: DataFrame) -> DataFrame:
    """Matches by the minute of their first goal (stoppage time ignored)."""
    return (goals.where(F.col("goal_no") == 1)
            .groupBy(F.col("time_elapsed").alias("minute")).agg(F.count(F.lit(1)).alias("n")))


def goal_minute_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches counted by the minute of their first goal."""
    return goal_minute_histogram(goals_from_tables(spark, base_dir))


def score_state_counts(goals: DataFrame) -> DataFrame:
    """How many matches pass through each score at each goal number."""
    return goals.groupBy("goal_no", "score_label").agg(F.count_distinct("fixture_id").alias("n"))


def score_state_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches passing through each score at each goal number."""
    return score_state_counts(goals_from_tables(spark, base_dir))


def goal_paths(goals: DataFrame, totals: DataFrame, max_goals: int = 10) -> DataFrame:
    """Frequency of each scoring order such as 'H-A-H' over a match's first goals.

    Each match contributes at most ``max_goals`` sides, so its list is bounded.
    ``totals`` is a one-row DataFrame with column ``total``, the denominator of
    ``prc_total``. Both denominators are scalar subqueries: each is computed
    once and used as a constant, with no join.
    """
    firsts = goals.where(F.col("goal_no") <= max_goals)
    per_match = firsts.groupBy("fixture_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("goal_no", "side"))),
                                 lambda s: s["side"]), "-").alias("path"))
    counts = per_match.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    scored = goals.agg(F.count_distinct("fixture_id")).scalar()
    total = totals.select("total").scalar()
    return counts.select("path", "n",
                         F.round(F.lit(100.0) * F.col("n") / scored, 2).alias("prc_scored"),
                         F.round(F.lit(100.0) * F.col("n") / total, 2).alias("prc_total"))


def goal_paths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring orders; the total is the number of finished fixtures."""
    cur = current_fixtures(read_table(spark, base_dir, "fixtures"))
    goals = goal_timeline(first_load_events(read_table(spark, base_dir, "match_events")), cur)
    totals = (cur.where(F.col("fixture_status_short").isin(*DONE))
              .agg(F.count(F.lit(1)).alias("total")))
    return goal_paths(goals, totals)


def second_goal_gap(goals: DataFrame, fixtures_of_interest: DataFrame) -> DataFrame:
    """Minutes of the first and second goals and their gap, stoppage time ignored."""
    two = goals.where(F.col("goal_no") <= 2).join(
        fixtures_of_interest.select("fixture_id").distinct(), "fixture_id", "left_semi")
    pivot = two.groupBy("fixture_id").agg(
        F.max(F.when(F.col("goal_no") == 1, F.col("time_elapsed"))).alias("first_minute"),
        F.max(F.when(F.col("goal_no") == 2, F.col("time_elapsed"))).alias("second_minute"),
        F.max("goal_no").alias("_n"))
    return pivot.where(F.col("_n") == 2).select(
        "fixture_id", "first_minute", "second_minute",
        (F.col("second_minute") - F.col("first_minute")).alias("gap"))


def second_goal_gap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goal gaps for all settled picks."""
    picks = settled_from_tables(spark, base_dir, DEFAULT_AS_OF, None)
    return second_goal_gap(goals_from_tables(spark, base_dir), picks)


def red_card_timeline(incidents: DataFrame) -> DataFrame:
    """In matches with a sending-off: goals and non-yellow cards with ordinals,
    running counts and match totals."""
    is_red = ((F.col("type") == "Card") & F.col("detail").isNotNull()
              & (F.col("detail") != "Yellow Card"))
    rows = incidents.where((F.col("type") == "Goal") | is_red).withColumn(
        "_red", F.when(F.col("type") == "Card", 1).otherwise(0))
    with_red = rows.groupBy("fixture_id").agg(F.max("_red").alias("_has"))
    rows = rows.join(with_red.where(F.col("_has") == 1).select("fixture_id"), "fixture_id",
                     "left_semi")
    w = event_window()
    w_rev = Window.partitionBy("fixture_id").orderBy(
        F.col("time_elapsed").desc_nulls_last(), F.col("time_extra").desc_nulls_last(),
        F.col("event_seq").desc())
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("fixture_id")
    goal = F.when(F.col("type") == "Goal", 1).otherwise(0)
    return rows.select(
        "fixture_id", "event_seq", "type", "time_elapsed",
        F.row_number().over(w).cast("int").alias("seq"),
        F.row_number().over(w_rev).cast("int").alias("rev_seq"),
        F.row_number().over(event_window(("fixture_id", "type"))).cast("int").alias("type_seq"),
        F.sum(goal).over(run).cast("int").alias("goals_so_far"),
        F.sum("_red").over(run).cast("int").alias("reds_so_far"),
        F.sum(goal).over(whole).cast("int").alias("goals_total"),
        F.sum("_red").over(whole).cast("int").alias("reds_total"))


def red_card_timeline_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered goals and sendings-off of every match with a sending-off."""
    return red_card_timeline(first_load_events(read_table(spark, base_dir, "match_events")))


def goal_after_red(timeline: DataFrame, nth: int = 2, before: int = 70) -> DataFrame:
    """Matches with and without a goal after the ``nth`` red, when it came before ``before``."""
    reds = timeline.where((F.col("type") == "Card") & (F.col("type_seq") == nth)
                          & (F.col("time_elapsed") < before)).select(
        "fixture_id", F.col("seq").alias("red_seq"))
    last_goal = timeline.where(F.col("type") == "Goal").groupBy("fixture_id").agg(
        F.max("seq").alias("last_goal_seq"))
    flagged = reds.join(last_goal, "fixture_id", "left").select(
        F.when(F.col("last_goal_seq") > F.col("red_seq"), "Y").otherwise("N").alias("goal_after"))
    return flagged.groupBy("goal_after").agg(F.count(F.lit(1)).alias("n"))


def goal_after_red_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches with and without a goal after a second sending-off before minute 70."""
    return goal_after_red(red_card_timeline_job(spark, base_dir))


def first_goals(goals: DataFrame, current: DataFrame, stored_odds: DataFrame,
                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """First goal of each priced finished match dated before ``as_of`` minus one day."""
    done = current.where(F.col("fixture_status_short").isin(*DONE)
                         & (F.to_date("fixture_date") < F.date_sub(as_of_date(as_of), 1))).select(
        "fixture_id", (F.col("goals_home") + F.col("goals_away")).alias("total_goals"))
    priced = stored_odds.where(F.col("home").isNotNull() & F.col("away").isNotNull()).select(
        "fixture_id", "home", "away")
    first = goals.where(F.col("goal_no") == 1).select("fixture_id", "side", "time_elapsed")
    return first.join(done, "fixture_id").join(priced, "fixture_id").select(
        "fixture_id", "side", "time_elapsed", "home", "away", "total_goals")


def first_goals_from_tables(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    cur = current_fixtures(read_table(spark, base_dir, "fixtures"))
    goals = goal_timeline(first_load_events(read_table(spark, base_dir, "match_events")), cur)
    odds = bookmaker_fallback(read_table(spark, base_dir, "match_odds"))
    return first_goals(goals, cur, odds, as_of)


def first_goals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First goal of each priced finished match with prices and final goal total."""
    return first_goals_from_tables(spark, base_dir)


def over15_model(firsts: DataFrame, keep_zero_cells: bool = False, width: int = 5,
                 last_minute: int = 45) -> DataFrame:
    """Over-1.5 hit rates by price basis, scoring side, minute bucket and rounded price,
    accumulated from the shortest price.

    Each match counts once per basis (its home and its away price). Cells with
    no hit are dropped before accumulating unless ``keep_zero_cells``. All cells
    come from one aggregation; the running totals are a window over the small
    cell table.
    """
    rows = firsts.where(F.col("time_elapsed") <= last_minute)
    long = rows.select("side", "time_elapsed", "total_goals",
                       F.inline(F.array(F.struct(F.lit("home").alias("basis"),
                                                 F.col("home").alias("raw")),
                                        F.struct(F.lit("away").alias("basis"),
                                                 F.col("away").alias("raw")))))
    long = long.withColumns({"price": round_price_1dp(F.col("raw")),
                             "stop": minute_bucket_stop(F.col("time_elapsed"), width)})
    cells = long.groupBy("basis", "side", "stop", "price").agg(
        F.count_if(F.col("total_goals") > 1).cast("bigint").alias("hits"),
        F.count(F.lit(1)).alias("trials"))
    cells = cells.withColumn("ratio", F.col("hits") / F.col("trials"))
    if not keep_zero_cells:
        cells = cells.where(F.col("hits") > 0)
    out = cumulative_rate(cells, ["basis", "side", "stop"], ["price"])
    return out.select("basis", "side", "stop", "price", "hits", "trials", "ratio", "hits_cum",
                      "trials_cum", "ratio_cum")


def over15_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first-goal model: over-1.5 hit rates by price basis, side, bucket and price."""
    return over15_model(first_goals_from_tables(spark, base_dir))


def over15_signals(model: DataFrame, goals: DataFrame, current: DataFrame, stored_odds: DataFrame,
                   threshold: float = 0.89, width: int = 5) -> DataFrame:
    """Live one-goal matches whose first goal hits a strong home-basis model cell.

    The model is bounded by basis x side x bucket x price grid, so it is broadcast
    after a size check.
    """
    live = current.where(F.col("fixture_status_short").isin(*LIVE)
                         & ((F.col("goals_home") + F.col("goals_away")) == 1)).select("fixture_id")
    priced = stored_odds.select("fixture_id", round_price_1dp(F.col("home")).alias("price"))
    first = goals.where(F.col("goal_no") == 1).select(
        "fixture_id", "side", minute_bucket_stop(F.col("time_elapsed"), width).alias("stop"))
    cells = bounded_broadcast(model.where((F.col("basis") == "home")
                                    & (F.col("ratio_cum") >= threshold)).select(
        "side", "stop", "price", "ratio_cum"))
    return (first.join(live, "fixture_id", "left_semi").join(priced, "fixture_id")
            .join(cells, ["side", "stop", "price"])
            .select("fixture_id", "side", "stop", "price", "ratio_cum"))


def over15_signals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live one-goal matches that hit a strong cell of the first-goal model."""
    cur = current_fixtures(read_table(spark, base_dir, "fixtures"))
    goals = goal_timeline(first_load_events(read_table(spark, base_dir, "match_events")), cur)
    odds = bookmaker_fallback(read_table(spark, base_dir, "match_odds"))
    # The fitted model is small (bounded by its cells); it is kept in memory so
    # its size check and the scoring join do not fit it twice.
    model = over15_model(first_goals(goals, cur, odds)).persist()
    return over15_signals(model, goals, cur, odds)


# ---- DuckDB reference text, used by the tests -------------------------------------------------

_GOALS_CTE = """
ev AS (
  SELECT DISTINCT ON (fixture_id, event_seq, polled_at) m.* FROM match_events m
  JOIN (SELECT fixture_id, min(polled_at) AS p FROM match_events GROUP BY fixture_id) f
    ON f.fixture_id = m.fixture_id AND f.p = m.polled_at),
cur AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY polled_at DESC) AS rn
          FROM fixtures) q WHERE rn = 1),
g0 AS (
  SELECT e.*, CASE WHEN e.team_id = c.teams_home_id THEN 'H' ELSE 'A' END AS side
  FROM ev e LEFT JOIN cur c USING (fixture_id) WHERE e.type = 'Goal'),
gt AS (
  SELECT fixture_id, event_seq, time_elapsed, time_extra, side,
    CAST(row_number() OVER (PARTITION BY fixture_id ORDER BY time_elapsed NULLS FIRST,
         time_extra NULLS FIRST, event_seq) AS INTEGER) AS goal_no,
    CAST(row_number() OVER (PARTITION BY fixture_id, side ORDER BY time_elapsed NULLS FIRST,
         time_extra NULLS FIRST, event_seq) AS INTEGER) AS side_no,
    CAST(sum(CASE WHEN side = 'H' THEN 1 ELSE 0 END) OVER (PARTITION BY fixture_id
         ORDER BY time_elapsed NULLS FIRST, time_extra NULLS FIRST, event_seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS home_tally,
    CAST(sum(CASE WHEN side = 'A' THEN 1 ELSE 0 END) OVER (PARTITION BY fixture_id
         ORDER BY time_elapsed NULLS FIRST, time_extra NULLS FIRST, event_seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS away_tally
  FROM g0),
gl AS (SELECT *, home_tally::VARCHAR || '-' || away_tally::VARCHAR AS score_label FROM gt)
"""

GOAL_TIMELINE_SQL = "WITH " + _GOALS_CTE + "SELECT * FROM gl"

GOAL_MINUTE_HISTOGRAM_SQL = "WITH " + _GOALS_CTE + """
SELECT time_elapsed AS minute, count(*) AS n FROM gl WHERE goal_no = 1 GROUP BY 1
"""

SCORE_STATE_COUNTS_SQL = "WITH " + _GOALS_CTE + """
SELECT goal_no, score_label, count(DISTINCT fixture_id) AS n FROM gl GROUP BY 1, 2
"""

GOAL_PATHS_SQL = "WITH " + _GOALS_CTE + """,
paths AS (SELECT fixture_id, string_agg(side, '-' ORDER BY goal_no) AS path FROM gl
          WHERE goal_no <= 10 GROUP BY fixture_id),
scored AS (SELECT count(DISTINCT fixture_id) AS s FROM gl),
total AS (SELECT count(*) AS t FROM cur WHERE fixture_status_short IN ('FT', 'AET', 'PEN'))
SELECT path, count(*) AS n, round(100.0 * count(*) / any_value(s), 2) AS prc_scored,
       round(100.0 * count(*) / any_value(t), 2) AS prc_total
FROM paths, scored, total GROUP BY path
"""

_REDS_CTE = _GOALS_CTE + """,
rc0 AS (
  SELECT *, CASE WHEN type = 'Card' THEN 1 ELSE 0 END AS red FROM ev
  WHERE type = 'Goal' OR (type = 'Card' AND detail IS NOT NULL AND detail <> 'Yellow Card')),
rc1 AS (SELECT * FROM rc0 WHERE fixture_id IN (SELECT fixture_id FROM rc0 WHERE red = 1)),
rc AS (
  SELECT fixture_id, event_seq, type, time_elapsed,
    CAST(row_number() OVER (PARTITION BY fixture_id ORDER BY time_elapsed NULLS FIRST,
         time_extra NULLS FIRST, event_seq) AS INTEGER) AS seq,
    CAST(row_number() OVER (PARTITION BY fixture_id ORDER BY time_elapsed DESC NULLS LAST,
         time_extra DESC NULLS LAST, event_seq DESC) AS INTEGER) AS rev_seq,
    CAST(row_number() OVER (PARTITION BY fixture_id, type ORDER BY time_elapsed NULLS FIRST,
         time_extra NULLS FIRST, event_seq) AS INTEGER) AS type_seq,
    CAST(sum(1 - red) OVER (PARTITION BY fixture_id ORDER BY time_elapsed NULLS FIRST,
         time_extra NULLS FIRST, event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS INTEGER) AS goals_so_far,
    CAST(sum(red) OVER (PARTITION BY fixture_id ORDER BY time_elapsed NULLS FIRST,
         time_extra NULLS FIRST, event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS INTEGER) AS reds_so_far,
    CAST(sum(1 - red) OVER (PARTITION BY fixture_id) AS INTEGER) AS goals_total,
    CAST(sum(red) OVER (PARTITION BY fixture_id) AS INTEGER) AS reds_total
  FROM rc1)
"""

RED_CARD_TIMELINE_SQL = "WITH " + _REDS_CTE + "SELECT * FROM rc"

GOAL_AFTER_RED_SQL = "WITH " + _REDS_CTE + """,
r2 AS (SELECT fixture_id, seq FROM rc WHERE type = 'Card' AND type_seq = 2 AND time_elapsed < 70)
SELECT CASE WHEN EXISTS (SELECT 1 FROM rc g WHERE g.fixture_id = r2.fixture_id
                         AND g.type = 'Goal' AND g.seq > r2.seq) THEN 'Y' ELSE 'N' END
         AS goal_after, count(*) AS n
FROM r2 GROUP BY 1
"""

_FIRST_GOALS_CTE = _GOALS_CTE + """,
odds AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY fixture_id
        ORDER BY polled_at, CASE bookmaker_id WHEN 4 THEN 1 WHEN 16 THEN 2 ELSE 3 END) AS rn
    FROM match_odds WHERE bookmaker_id IN (4, 16, 6)) q WHERE rn = 1),
fg AS (
  SELECT g.fixture_id, g.side, g.time_elapsed, o.home, o.away,
         c.goals_home + c.goals_away AS total_goals
  FROM gl g JOIN cur c USING (fixture_id) JOIN odds o USING (fixture_id)
  WHERE g.goal_no = 1 AND c.fixture_status_short IN ('FT', 'AET', 'PEN')
    AND CAST(c.fixture_date AS DATE) < DATE '2025-05-30'
    AND o.home IS NOT NULL AND o.away IS NOT NULL)
"""

FIRST_GOALS_SQL = "WITH " + _FIRST_GOALS_CTE + "SELECT * FROM fg"

_OVER15_CTE = _FIRST_GOALS_CTE + """,
lg AS (
  SELECT 'home' AS basis, side, time_elapsed, total_goals, CAST(round(home, 1) AS DECIMAL(8, 1)) AS price
  FROM fg WHERE time_elapsed <= 45
  UNION ALL
  SELECT 'away', side, time_elapsed, total_goals, CAST(round(away, 1) AS DECIMAL(8, 1))
  FROM fg WHERE time_elapsed <= 45),
cells AS (
  SELECT basis, side, CAST(ceil(time_elapsed / 5.0) * 5 AS INTEGER) AS stop, price,
         count(*) FILTER (WHERE total_goals > 1) AS hits, count(*) AS trials
  FROM lg GROUP BY ALL),
m AS (
  SELECT basis, side, stop, price, hits, trials, hits / trials AS ratio,
    CAST(sum(hits) OVER (PARTITION BY basis, side, stop ORDER BY price
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS hits_cum,
    CAST(sum(trials) OVER (PARTITION BY basis, side, stop ORDER BY price
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS trials_cum
  FROM cells WHERE hits > 0),
model AS (SELECT *, hits_cum / trials_cum AS ratio_cum FROM m)
"""

OVER15_MODEL_SQL = "WITH " + _OVER15_CTE + "SELECT * FROM model"

OVER15_SIGNALS_SQL = "WITH " + _OVER15_CTE + """
SELECT g.fixture_id, g.side, CAST(ceil(g.time_elapsed / 5.0) * 5 AS INTEGER) AS stop, m.price,
       m.ratio_cum
FROM gl g JOIN cur c USING (fixture_id) JOIN odds o USING (fixture_id)
JOIN model m ON m.basis = 'home' AND m.side = g.side
  AND m.stop = CAST(ceil(g.time_elapsed / 5.0) * 5 AS INTEGER)
  AND m.price = CAST(round(o.home, 1) AS DECIMAL(8, 1))
WHERE g.goal_no = 1 AND c.fixture_status_short IN ('1H', 'HT', '2H')
  AND c.goals_home + c.goals_away = 1 AND m.ratio_cum >= 0.89
"""

# Goal gaps of settled picks (any date): incidents of each fixture's first load,
# goals in match order, the first two minutes without stoppage time.
SECOND_GOAL_GAP_SQL = "WITH " + SETTLED_CTE + """,
ev AS (
  SELECT DISTINCT ON (fixture_id, event_seq, polled_at) m.* FROM match_events m
  JOIN (SELECT fixture_id, min(polled_at) AS p FROM match_events GROUP BY fixture_id) f
    ON f.fixture_id = m.fixture_id AND f.p = m.polled_at),
gn AS (
  SELECT fixture_id, time_elapsed,
    row_number() OVER (PARTITION BY fixture_id ORDER BY time_elapsed NULLS FIRST,
                       time_extra NULLS FIRST, event_seq) AS goal_no
  FROM ev WHERE type = 'Goal'),
two AS (
  SELECT fixture_id,
    CAST(max(time_elapsed) FILTER (WHERE goal_no = 1) AS INTEGER) AS first_minute,
    CAST(max(time_elapsed) FILTER (WHERE goal_no = 2) AS INTEGER) AS second_minute
  FROM gn WHERE goal_no <= 2 AND fixture_id IN (SELECT fixture_id FROM settled)
  GROUP BY fixture_id HAVING max(goal_no) = 2)
SELECT fixture_id, first_minute, second_minute, second_minute - first_minute AS gap FROM two
"""
