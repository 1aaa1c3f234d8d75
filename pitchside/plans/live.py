"""Per-poll team statistics: alignment with scores, lags, deltas, pressure.

Statistics are running totals polled every few minutes. Aligning them with
the score snapshot of the same poll gives each team's status and goals; lags
and deltas are windows over each fixture-team's polls in time order, sharing
one shuffle on (fixture_id, team_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.codes import DEFAULT_AS_OF, as_of_ts
from pitchside.functions.outcomes import yes_no
from pitchside.operators.frequency import conditional_frequency
from pitchside.operators.keyed import latest_per_key
from pitchside.sources.tables import read_table

STAT_COUNTERS = ["ball_possession", "passes_prc", "total_shots", "blocked_shots", "corner_kicks",
                 "fouls", "goalkeeper_saves", "offsides", "passes_accurate", "red_cards",
                 "shots_insidebox", "shots_off_goal", "shots_on_goal", "shots_outsidebox",
                 "total_passes", "yellow_cards"]
# Counters whose change between polls is reported (not the two percentages).
DELTA_COUNTERS = ["blocked_shots", "corner_kicks", "fouls", "goalkeeper_saves", "offsides",
                  "passes_accurate", "red_cards", "shots_insidebox", "shots_off_goal",
                  "shots_on_goal", "shots_outsidebox", "total_passes", "yellow_cards",
                  "total_shots"]
# Counters shown next to their previous value (not the percentages or total shots).
LAG_COUNTERS = [c for c in DELTA_COUNTERS if c != "total_shots"]


#: What the next poll's changes are worked out from.
POLL_COLUMNS = ["fixture_id", "team_id", "polled_at", "minute", "status_short", *DELTA_COUNTERS]


def poll_window():
    return Window.partitionBy("fixture_id", "team_id").orderBy("polled_at")


def align_stats(stats: DataFrame, scores: DataFrame) -> DataFrame:
    """Statistics beside the score snapshot of the same fixture and poll.

    Repeated polls are dropped on both sides. The team's side decides its goals;
    status comes from the score row. Both logs are brought together by fixture,
    in one shuffle that the windows over a team's polls use too; each poll's
    score row is sorted before its statistics, which take their values from it.
    """
    of_score = ["status_short", "home_team_id", "away_team_id", "goals_home", "goals_away", "fixture_date"]
    rows = stats.withColumn("_is_stat", F.lit(True)).unionByName(
        scores.select("fixture_id", "polled_at", *of_score, F.lit(False).alias("_is_stat")), allowMissingColumns=True)
    poll = Window.partitionBy("fixture_id", "polled_at").orderBy("_is_stat", "team_id")
    known = (rows.where(F.col("fixture_id").isNotNull() & F.col("polled_at").isNotNull()).repartition("fixture_id")
             .withColumns({c: F.first(c).over(poll) for c in of_score}
                          | {"_scored": ~F.first("_is_stat").over(poll),
                             "_copy": F.lag("_is_stat").over(poll) & F.lag("team_id").over(poll).eqNullSafe(F.col("team_id"))}))
    return (known.where(F.col("_is_stat") & F.col("_scored") & ~F.col("_copy"))
            .withColumn("goals", F.when(F.col("team_id") == F.col("home_team_id"), F.col("goals_home"))
                        .otherwise(F.col("goals_away")))
            .drop("_is_stat", "_scored", "_copy", "goals_home", "goals_away"))


def aligned_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return align_stats(read_table(spark, base_dir, "stat_snapshots"),
                       read_table(spark, base_dir, "score_snapshots"))


def drop_repeated_halftime(aligned: DataFrame) -> DataFrame:
    """Keep only the first of consecutive half-time polls of each fixture and team."""
    flagged = aligned.withColumn("_prev_status", F.lag("status_short").over(poll_window()))
    return flagged.where(~((F.col("status_short") == "HT")
                           & F.col("_prev_status").eqNullSafe(F.lit("HT")))).drop("_prev_status")


def stat_deltas(aligned: DataFrame, counters: list[str] = DELTA_COUNTERS) -> DataFrame:
    """Change since the previous kept poll; null at the first poll; negatives kept."""
    kept = drop_repeated_halftime(aligned)
    w = poll_window()
    return kept.select("fixture_id", "team_id", "polled_at", "minute", "status_short",
                       *[(F.col(c) - F.lag(c).over(w)).cast("int").alias(f"d_{c}")
                         for c in counters])


def latest_team_polls(polls: DataFrame, days: int = 7) -> DataFrame:
    """Each team's latest poll in a match, without repeated half-time polls, of matches polled in the last ``days``.

    The next poll's changes continue from it. A match that is resumed later than that starts anew.
    """
    recent = F.col("polled_at") >= polls.agg(F.max("polled_at") - F.expr(f"INTERVAL {days} DAYS")).scalar()
    return latest_per_key(drop_repeated_halftime(polls).where(recent), ["fixture_id", "team_id"])


def stat_deltas_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team and poll, the change in 14 counters since the previous poll."""
    return stat_deltas(aligned_from_tables(spark, base_dir))


def with_match_date(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Add the day of the match, the same for all its polls even when it runs past midnight."""
    return rows.join(current.select("fixture_id", F.to_date("fixture_date").alias("match_date")), "fixture_id", "left")


def stat_lags(aligned: DataFrame) -> DataFrame:
    """Each counter and the team's goals next to their value at the previous poll,
    with refresh_cnt numbering polls from 1 = newest."""
    w = poll_window()
    # Newest-first numbering from the same ascending sort: polls are unique per
    # fixture and team, so it is the poll count minus the ascending number plus one.
    # The count keeps the order too, or the polls would be sorted once more for it.
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    refresh = F.count(F.lit(1)).over(whole) - F.row_number().over(w) + 1
    cols = []
    for c in ["goals"] + LAG_COUNTERS:
        cols += [F.col(c), F.lag(c).over(w).alias(f"prev_{c}")]
    return aligned.select("fixture_id", "team_id", "polled_at",
                          refresh.cast("int").alias("refresh_cnt"), *cols)


def stat_lags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's counters next to their values at the previous poll."""
    return stat_lags(aligned_from_tables(spark, base_dir))


def latest_poll_stats(stats: DataFrame, scores: DataFrame) -> DataFrame:
    """All aligned team statistics at the single newest poll that both logs hold.

    The newest poll is found from the keys alone; both scans then read only that poll.
    """
    key = ["fixture_id", "polled_at"]
    newest = stats.select(*key).join(scores.select(*key), key, "left_semi").agg(F.max("polled_at")).scalar()
    at_newest = F.col("polled_at") == newest
    return align_stats(stats.where(at_newest), scores.where(at_newest)).select(
        "fixture_id", "team_id", "polled_at", "minute", "shots_on_goal", "corner_kicks", "goals")


def latest_poll_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aligned team statistics at the newest poll."""
    return latest_poll_stats(read_table(spark, base_dir, "stat_snapshots"), read_table(spark, base_dir, "score_snapshots"))


def home_pressure(stats: DataFrame, scores: DataFrame, as_of: str = DEFAULT_AS_OF,
                  minutes: int = 95, shots: int = 3) -> DataFrame:
    """Recent kick-offs trailing 0-1 at home whose home side has at least ``shots``
    shots on goal in the latest poll at or before ``as_of``."""
    now = as_of_ts(as_of)
    recent = scores.where((F.col("fixture_date") > now - F.expr(f"INTERVAL {minutes} MINUTES"))
                          & (F.col("fixture_date") <= now) & (F.col("polled_at") <= now))
    latest = latest_per_key(recent, ["fixture_id"], "polled_at").where(
        (F.col("goals_home") == 0) & (F.col("goals_away") == 1))
    home_stats = stats.dropDuplicates(["fixture_id", "polled_at", "team_id"]).select(
        "fixture_id", "polled_at", F.col("team_id").alias("home_team_id"), "shots_on_goal")
    return (latest.join(home_stats, ["fixture_id", "polled_at", "home_team_id"])
            .where(F.col("shots_on_goal") >= shots)
            .select("fixture_id", "polled_at", "status_elapsed", "shots_on_goal"))


def home_pressure_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent kick-offs trailing 0-1 at home with at least three home shots on goal."""
    return home_pressure(read_table(spark, base_dir, "stat_snapshots"),
                         read_table(spark, base_dir, "score_snapshots"))


def goal_pressure_model(aligned: DataFrame, minutes: int = 10) -> DataFrame:
    """P(the team scores in the next ``minutes`` | its shots on goal in the last ``minutes``).

    Polls are compared within one half only: the latest one at least
    ``minutes`` earlier and the earliest one at least ``minutes`` later. Rows
    without both, or with an unknown counter, are left out; a counter that
    dipped gives negative shots.
    """
    half = Window.partitionBy("fixture_id", "team_id", "status_short").orderBy("_micros")
    gap = 60_000_000 * minutes
    shots_before = F.last("shots_on_goal").over(half.rangeBetween(Window.unboundedPreceding, -gap))
    goals_after = F.first("goals").over(half.rangeBetween(gap, Window.unboundedFollowing))
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("polled_at"))
    rows = aligned.where(F.col("status_short").isin("1H", "2H")).withColumn("_micros", micros).select(
        (F.col("shots_on_goal") - shots_before).cast("int").alias("shots"), (goals_after - F.col("goals")).alias("scored"))
    rows = rows.where(F.col("shots").isNotNull() & F.col("scored").isNotNull())
    return conditional_frequency(rows.withColumn("scored", yes_no(F.col("scored") > 0)), ["shots"], ["scored"])


def goal_pressure_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a team scores in the next ten minutes, given its recent shots on goal."""
    return goal_pressure_model(aligned_from_tables(spark, base_dir))


# ---- DuckDB reference text, used by the tests -------------------------------------------------

_ALIGNED_CTE = """
st AS (SELECT DISTINCT ON (fixture_id, polled_at, team_id) * FROM stat_snapshots),
sc AS (SELECT DISTINCT ON (fixture_id, polled_at) * FROM score_snapshots),
al AS (
  SELECT st.*, sc.status_short,
         CASE WHEN st.team_id = sc.home_team_id THEN sc.goals_home ELSE sc.goals_away END AS goals
  FROM st JOIN sc USING (fixture_id, polled_at))
"""

_DELTA_LIST = ["blocked_shots", "corner_kicks", "fouls", "goalkeeper_saves", "offsides",
               "passes_accurate", "red_cards", "shots_insidebox", "shots_off_goal",
               "shots_on_goal", "shots_outsidebox", "total_passes", "yellow_cards", "total_shots"]

STAT_DELTAS_SQL = "WITH " + _ALIGNED_CTE + """,
flagged AS (SELECT *, lag(status_short) OVER (PARTITION BY fixture_id, team_id ORDER BY polled_at)
                      AS prev_status FROM al),
kept AS (SELECT * FROM flagged WHERE NOT (status_short = 'HT' AND prev_status IS NOT DISTINCT FROM 'HT'))
SELECT fixture_id, team_id, polled_at, minute, status_short, """ + ", ".join(
    f"CAST({c} - lag({c}) OVER (PARTITION BY fixture_id, team_id ORDER BY polled_at) AS INTEGER) AS d_{c}"
    for c in _DELTA_LIST) + " FROM kept"

STAT_LAGS_SQL = "WITH " + _ALIGNED_CTE + """
SELECT fixture_id, team_id, polled_at,
  CAST(row_number() OVER (PARTITION BY fixture_id, team_id ORDER BY polled_at DESC) AS INTEGER)
    AS refresh_cnt, """ + ", ".join(
    f"{c}, lag({c}) OVER (PARTITION BY fixture_id, team_id ORDER BY polled_at) AS prev_{c}"
    for c in ["goals"] + [x for x in _DELTA_LIST if x != "total_shots"]) + " FROM al"

LATEST_POLL_STATS_SQL = "WITH " + _ALIGNED_CTE + """
SELECT fixture_id, team_id, polled_at, minute, shots_on_goal, corner_kicks, goals FROM al
WHERE polled_at = (SELECT max(polled_at) FROM al)
"""

HOME_PRESSURE_SQL = """
WITH recent AS (
  SELECT * FROM score_snapshots
  WHERE fixture_date > TIMESTAMP '2025-05-31 18:00:00' - INTERVAL 95 MINUTE
    AND fixture_date <= TIMESTAMP '2025-05-31 18:00:00'
    AND polled_at <= TIMESTAMP '2025-05-31 18:00:00'),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY polled_at DESC)
                          AS rn FROM recent) q WHERE rn = 1 AND goals_home = 0 AND goals_away = 1),
st AS (SELECT DISTINCT ON (fixture_id, polled_at, team_id) * FROM stat_snapshots)
SELECT l.fixture_id, l.polled_at, l.status_elapsed, s.shots_on_goal
FROM latest l JOIN st s ON s.fixture_id = l.fixture_id AND s.polled_at = l.polled_at
  AND s.team_id = l.home_team_id
WHERE s.shots_on_goal >= 3
"""

GOAL_PRESSURE_MODEL_SQL = "WITH " + _ALIGNED_CTE + """,
h AS (SELECT fixture_id, team_id, status_short, polled_at, shots_on_goal, goals FROM al
      WHERE status_short IN ('1H', '2H')),
around AS (
  SELECT h.shots_on_goal - b.shots_on_goal AS shots, CASE WHEN a.goals > h.goals THEN 'Y' ELSE 'N' END AS scored
  FROM h,
    LATERAL (SELECT shots_on_goal FROM h x WHERE x.fixture_id = h.fixture_id AND x.team_id = h.team_id
             AND x.status_short = h.status_short AND x.polled_at <= h.polled_at - INTERVAL 10 MINUTE
             ORDER BY polled_at DESC LIMIT 1) b,
    LATERAL (SELECT goals FROM h x WHERE x.fixture_id = h.fixture_id AND x.team_id = h.team_id
             AND x.status_short = h.status_short AND x.polled_at >= h.polled_at + INTERVAL 10 MINUTE
             ORDER BY polled_at LIMIT 1) a
  WHERE h.shots_on_goal + b.shots_on_goal + h.goals + a.goals IS NOT NULL),
n AS (SELECT shots, scored, count(*) AS n FROM around GROUP BY ALL)
SELECT shots, scored, n, CAST(sum(n) OVER (PARTITION BY shots) AS BIGINT) AS n_given,
       n / sum(n) OVER (PARTITION BY shots) AS ratio FROM n
"""
