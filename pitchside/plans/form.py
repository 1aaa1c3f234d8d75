"""Team form, pre-match panels and the frequency models built on them.

A team-game panel has two rows per finished fixture, one from each side.
Windows per team (kick-off order, fixture id breaking ties) give ordinals,
the previous game, the last three results and rolling goal sums. Frequency
tables over the panel are the models; today's fixtures are scored against
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.codes import DEFAULT_AS_OF, DONE, EXCLUDED_LEAGUES, LIVE, as_of_date
from pitchside.functions.outcomes import points, result_code, yes_no
from pitchside.functions.pricing import round_price_1dp
from pitchside.operators.dims import bounded_broadcast
from pitchside.operators.fixtures import (country_ranking, current_fixtures, finished_fixtures,
                                         league_dim, league_tiers)
from pitchside.operators.frequency import conditional_frequency
from pitchside.operators.odds import bookmaker_fallback
from pitchside.operators.windows import (guarded_previous_sum, previous_results_text,
                                         team_window, whole_hours_days)
from pitchside.sources.tables import read_table

TEAM_GAME_COLUMNS = ["fixture_id", "team_id", "opponent_id", "league_id", "fixture_date",
                     "game_place", "goals_for", "goals_against", "result", "ht_result", "pts"]


def _side(place: str, me: str, other: str):
    return F.struct(
        F.lit(place).alias("game_place"), F.col(f"teams_{me}_id").alias("team_id"),
        F.col(f"teams_{other}_id").alias("opponent_id"),
        F.col(f"goals_{me}").alias("goals_for"), F.col(f"goals_{other}").alias("goals_against"),
        F.col(f"score_halftime_{me}").alias("ht_for"),
        F.col(f"score_halftime_{other}").alias("ht_against"))


def _sides(current: DataFrame) -> DataFrame:
    """Explode each fixture row into its home and away side in one pass (no union,
    so the fixtures are scanned once)."""
    return current.select("fixture_id", "league_id", "fixture_date", "fixture_status_short",
                          F.inline(F.array(_side("H", "home", "away"), _side("A", "away", "home"))))


def team_games(current: DataFrame, as_of: str = DEFAULT_AS_OF, days: int | None = 100) -> DataFrame:
    """Two rows per finished, non-friendly fixture dated within ``days`` of ``as_of``.

    Goals are the fixture goals (also after extra time or penalties); a null
    score is a draw; the half-time result is null when either half-time score is.
    """
    fin = finished_fixtures(current, as_of, days)
    sides = _sides(fin)
    ht = F.when(F.col("ht_for").isNotNull() & F.col("ht_against").isNotNull(),
                result_code(F.col("ht_for"), F.col("ht_against")))
    res = result_code(F.col("goals_for"), F.col("goals_against"))
    return (sides.withColumn("result", res).withColumn("ht_result", ht)
            .withColumn("pts", points(F.col("result"))))


def team_games_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two rows per finished fixture of the last 100 days."""
    cur = current_fixtures(read_table(spark, base_dir, "fixtures"))
    return team_games(cur, DEFAULT_AS_OF, 100).select(*TEAM_GAME_COLUMNS)


def _own_price(games: DataFrame, stored_odds: DataFrame) -> DataFrame:
    prices = stored_odds.select("fixture_id", F.col("home").alias("_ph"), F.col("away").alias("_pa"),
                                F.lit(True).alias("is_priced"))
    return (games.join(prices, "fixture_id", "left")
            .withColumn("own_price", F.when(F.col("game_place") == "H", F.col("_ph"))
                        .otherwise(F.col("_pa")))
            .withColumn("home_price_1dp", round_price_1dp(F.col("_ph")))
            .withColumnRenamed("_pa", "away_price").drop("_ph"))


def with_form(games: DataFrame) -> DataFrame:
    """Add ordinals, days since the previous game, the last-3 streak and form points,
    and last-2/last-3 goal sums. Windows see only the rows given."""
    w = team_window()
    wd = team_window(order_desc=True)
    prev_date = F.lag("fixture_date").over(w)
    return games.withColumns({
        "games_order": (F.row_number().over(wd) - 1).cast("int"),
        "games_order_rev": (F.row_number().over(w) - 1).cast("int"),
        "days_since_last_game": whole_hours_days(F.col("fixture_date"), prev_date),
        "prev_goals_for": F.lag("goals_for").over(w),
        "prev_goals_against": F.lag("goals_against").over(w),
        "res_streak": previous_results_text("result", w, 3),
        "sum_pts": guarded_previous_sum("pts", w, 3),
        "last2_scored": guarded_previous_sum("goals_for", w, 2),
        "last2_conceded": guarded_previous_sum("goals_against", w, 2),
        "last3_scored": guarded_previous_sum("goals_for", w, 3),
        "last3_conceded": guarded_previous_sum("goals_against", w, 3),
    })


RESEARCH_COLUMNS = ["fixture_id", "team_id", "game_place", "result", "goals_for", "goals_against",
                    "games_order", "games_order_rev", "days_since_last_game", "res_streak",
                    "sum_pts", "league_level", "own_price", "home_price_1dp"]


def research_panel(current: DataFrame, leagues: DataFrame, stored_odds: DataFrame,
                   as_of: str = DEFAULT_AS_OF, days: int | None = 100) -> DataFrame:
    """Training panel: recent finished team-games with form, league level and own price."""
    games = with_form(team_games(current, as_of, days))
    levels = leagues.select("league_id", "league_level")
    return _own_price(games.join(levels, "league_id", "left"), stored_odds)


def research_panel_from_tables(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                               days: int | None = 100) -> DataFrame:
    cur = current_fixtures(read_table(spark, base_dir, "fixtures"))
    leagues = league_dim(read_table(spark, base_dir, "league_seasons"))
    odds = bookmaker_fallback(read_table(spark, base_dir, "match_odds"))
    return research_panel(cur, leagues, odds, as_of, days)


def research_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training panel over the last 100 days."""
    return research_panel_from_tables(spark, base_dir).select(*RESEARCH_COLUMNS)


CONTEXT_COLUMNS = RESEARCH_COLUMNS + ["league_tier", "fifa_rank", "confederation", "coach_id",
                                      "coach_name"]


def research_panel_context(panel: DataFrame, leagues: DataFrame, tiers: DataFrame,
                           ranking: DataFrame, coaches: DataFrame) -> DataFrame:
    """Training panel rows with the league's tier, the league country's ranking and
    confederation, and the team's coach for that fixture.

    ``leagues`` maps a league to its country code, ``tiers`` and ``ranking`` are
    one row per league and per country (both bounded by their domains, so they
    are broadcast after a size check); ``coaches`` is one row per fixture and
    team, joined on both keys.
    """
    countries = bounded_broadcast(leagues.select("league_id", "country_code").join(
        ranking, "country_code", "left").drop("country_code"))
    return (panel.join(tiers, "league_id", "left")
            .join(countries, "league_id", "left")
            .join(coaches, ["fixture_id", "team_id"], "left"))


def research_panel_context_job(spark: SparkSession, base_dir: str,
                               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The training panel with tier, country ranking and coach."""
    from pitchside.plans.players import latest_lineups, team_coaches
    seasons = read_table(spark, base_dir, "league_seasons")
    panel = research_panel_from_tables(spark, base_dir, as_of)
    coaches = team_coaches(latest_lineups(read_table(spark, base_dir, "lineups")))
    ranking = country_ranking(read_table(spark, base_dir, "country_info"), as_of)
    return research_panel_context(panel, league_dim(seasons), league_tiers(seasons, as_of),
                                  ranking, coaches).select(*CONTEXT_COLUMNS)


MATCHDAY_COLUMNS = ["team_id", "fixture_id", "games_order", "game_place", "result", "goals_for",
                    "goals_against", "res_streak", "sum_pts", "rank", "points", "own_price"]


def matchday_panel(current: DataFrame, leagues: DataFrame, stored_odds: DataFrame,
                   standings: DataFrame, as_of: str = DEFAULT_AS_OF, days: int | None = 60,
                   max_order: int = 10) -> DataFrame:
    """Scoring panel: each team playing today, its recent finished games plus today's fixtures.

    Every fixture of today has ``games_order`` 0, null goals and a null result,
    even if it has finished. Finished games of earlier days count from 1, the
    newest. Rows with ``games_order > max_order`` are cut. The streak, form points
    and goal sums then come from the three games that follow in that order, which
    are games 1 to 3 for each of today's fixtures.
    """
    today = current.where(F.to_date("fixture_date") == as_of_date(as_of))
    today_sides = _sides(today).select(
        "fixture_id", "league_id", "fixture_date", "fixture_status_short", "game_place",
        "team_id", "opponent_id", "ht_for", "ht_against",
        F.lit(None).cast("int").alias("goals_for"), F.lit(None).cast("int").alias("goals_against"),
        F.lit(None).cast("string").alias("result"), F.lit(None).cast("string").alias("ht_result"),
        F.lit(None).cast("int").alias("pts"),
        F.lit(True).alias("is_today"))
    playing = today_sides.select("team_id").distinct()
    history = (team_games(current, as_of, days)
               .where(F.to_date("fixture_date") < as_of_date(as_of))
               .join(playing, "team_id", "left_semi")
               .withColumn("is_today", F.lit(False)))
    rows = history.unionByName(today_sides.select(*history.columns))
    newest_first = Window.partitionBy("team_id", "is_today").orderBy(F.desc("fixture_date"), F.desc("fixture_id"))
    rows = rows.withColumn("games_order", F.when(F.col("is_today"), 0).otherwise(F.row_number().over(newest_first)))
    by_order = Window.partitionBy("team_id").orderBy("games_order")
    rows = rows.withColumn("days_since_last_game", whole_hours_days(
        F.col("fixture_date"), F.max("fixture_date").over(by_order.rangeBetween(1, 1)))).where(
        F.col("games_order") <= max_order)
    three = by_order.rangeBetween(1, 3)
    results = F.collect_list("result").over(three)
    total = lambda column: F.when(F.count(column).over(three) == 3, F.sum(column).over(three)).cast("int")
    rows = rows.withColumns({
        "res_streak": F.concat(*[F.coalesce(F.get(results, F.lit(i)), F.lit("NA")) for i in range(3)]),
        "sum_pts": total("pts"),
        "last3_scored": total("goals_for"),
        "last3_conceded": total("goals_against"),
    })
    table = standings.dropDuplicates(["league_id", "team_id"]).select(
        "league_id", "team_id", "rank", "points")
    levels = leagues.select("league_id", "league_level")
    rows = rows.join(table, ["league_id", "team_id"], "left").join(levels, "league_id", "left")
    return _own_price(rows, stored_odds)


def matchday_panel_from_tables(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                               days: int | None = 60) -> DataFrame:
    cur = current_fixtures(read_table(spark, base_dir, "fixtures"))
    leagues = league_dim(read_table(spark, base_dir, "league_seasons"))
    odds = bookmaker_fallback(read_table(spark, base_dir, "match_odds"))
    standings = read_table(spark, base_dir, "standings")
    return matchday_panel(cur, leagues, odds, standings, as_of, days)


def matchday_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring panel for the teams playing today."""
    return matchday_panel_from_tables(spark, base_dir).select(*MATCHDAY_COLUMNS)


# ---- models over the training panel -------------------------------------------------------

def result_by_form(panel: DataFrame) -> DataFrame:
    """P(result | place, points from the previous three games)."""
    return conditional_frequency(panel, ["game_place", "sum_pts"], ["result"])


def result_by_form_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result frequencies given place and form points, from the 100-day training panel."""
    return result_by_form(research_panel_from_tables(spark, base_dir))


def home_away_pairs(panel: DataFrame, how: str) -> DataFrame:
    home = panel.where(F.col("game_place") == "H").select(
        "fixture_id", F.col("sum_pts").alias("home_pts"), F.col("result").alias("result"),
        *[F.col(c) for c in panel.columns if c in ("away_price", "fixture_date", "fixture_status_short")])
    away = panel.where(F.col("game_place") == "A").select(
        "fixture_id", F.col("sum_pts").alias("away_pts"))
    return home.join(away, "fixture_id", how).withColumn(
        "pts_diff", (F.col("home_pts") - F.col("away_pts")).cast("int"))


def form_points_histogram(panel: DataFrame) -> DataFrame:
    """Team-games counted by form points from the previous three games (width 1).

    The count table behind the form-points chart; games without three previous
    games have no form points and are left out.
    """
    return (panel.where(F.col("sum_pts").isNotNull()).groupBy("sum_pts")
            .agg(F.count(F.lit(1)).alias("n")))


def form_points_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-panel team-games counted by form points."""
    return form_points_histogram(research_panel_from_tables(spark, base_dir))


def result_by_form_gap(panel: DataFrame) -> DataFrame:
    """P(home result | home form minus away form); home form required, away optional."""
    pairs = home_away_pairs(panel.where((F.col("game_place") == "A") | F.col("sum_pts").isNotNull()),
                       "left")
    return conditional_frequency(pairs, ["pts_diff"], ["result"])


def result_by_form_gap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home result frequencies given the home-minus-away form gap."""
    return result_by_form_gap(research_panel_from_tables(spark, base_dir))


def form_matchup_model(panel: DataFrame) -> DataFrame:
    """P(home result | home form points, home-minus-away gap), null forms as groups."""
    pairs = home_away_pairs(panel, "inner")
    return conditional_frequency(pairs, ["home_pts", "pts_diff"], ["result"])


def form_matchup_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home result frequencies given home form and the form gap (the scoring model)."""
    return form_matchup_model(research_panel_from_tables(spark, base_dir))


SCORABLE_STATUSES = ("NS",) + LIVE + ("FT",)


def double_chance_value(model: DataFrame, today_panel: DataFrame) -> DataFrame:
    """Model chance of home-or-draw against the market's, and the fair price.

    The model table is bounded by its cells (form points 0-9 or null, gap -9 to
    9 or null, three results), so it is broadcast after a size check. Cells
    match null to null.
    """
    rows = today_panel.where((F.col("games_order") == 0)
                             & F.col("fixture_status_short").isin(*SCORABLE_STATUSES)
                             & F.col("is_priced"))
    pairs = home_away_pairs(rows, "inner")
    losses = bounded_broadcast(model.where(F.col("result") == "L").select(
        F.col("home_pts").alias("m_home_pts"), F.col("pts_diff").alias("m_pts_diff"),
        F.col("ratio").alias("loss_ratio")))
    cond = (pairs["home_pts"].eqNullSafe(losses["m_home_pts"])
            & pairs["pts_diff"].eqNullSafe(losses["m_pts_diff"]))
    scored = pairs.join(losses, cond, "left")
    calc = F.lit(1.0) - F.col("loss_ratio")
    market = F.lit(1.0) - F.try_divide(F.lit(1.0), F.col("away_price").cast("double"))
    return scored.select(
        "fixture_id", "home_pts", "pts_diff", F.col("away_price").alias("away"),
        calc.alias("calc_ratio_1x"), market.alias("odds_prob_1x"),
        F.when(calc != 0, F.lit(1.0) / calc).alias("calc_odds_1x"),
        (calc - market).alias("prob_diff"))


def double_chance_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score today's priced fixtures against the form matchup model.

    The fitted model (at most a few hundred cells) is kept in memory, so its
    size check and the scoring join read it once fitted instead of fitting twice.
    """
    model = form_matchup_model(research_panel_from_tables(spark, base_dir)).persist()
    return double_chance_value(model, matchday_panel_from_tables(spark, base_dir))


def over15_by_halftime(panel: DataFrame) -> DataFrame:
    """Home sides scoreless at half time: P(over 1.5 | opponent led by exactly one)."""
    rows = panel.where((F.col("game_place") == "H") & (F.col("ht_for") == 0)
                       & F.col("ht_against").isNotNull())
    rows = rows.select(yes_no(F.col("ht_against") == 1).alias("opp_ht_one"),
                       yes_no((F.col("goals_for") + F.col("goals_against")) > 1).alias("over_1_5"))
    return conditional_frequency(rows, ["opp_ht_one"], ["over_1_5"])


def over15_by_halftime_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Over-1.5 frequencies for home sides scoreless at half time."""
    return over15_by_halftime(research_panel_from_tables(spark, base_dir))


def result_by_streak(panel: DataFrame, skip_first: int = 3) -> DataFrame:
    """P(result | place, previous three results), skipping each team's first games."""
    rows = panel.where(F.col("games_order_rev") >= skip_first)
    return conditional_frequency(rows, ["game_place", "res_streak"], ["result"])


def result_by_streak_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result frequencies given place and the previous three results."""
    return result_by_streak(research_panel_from_tables(spark, base_dir))


def result_by_streak_clean_sheets(panel: DataFrame, skip_first: int = 3,
                                  max_level: int = 2) -> DataFrame:
    """P(result | place, previous three results) for teams of leagues at level
    <= ``max_level`` that conceded nothing in their previous three games."""
    rows = panel.where((F.col("last3_conceded") == 0) & (F.col("league_level") <= max_level))
    return result_by_streak(rows, skip_first)


def result_by_streak_clean_sheets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streak model for level 1-2 teams that conceded nothing in their previous three games."""
    return result_by_streak_clean_sheets(research_panel_from_tables(spark, base_dir))


def outcome_by_recent_goals(panel: DataFrame, max_level: int = 2, max_scored_sum: int = 4) -> DataFrame:
    """Five frequency tables for leagues at level <= ``max_level``, stacked long.

    By place: goals scored given last-3 scored (sums under ``max_scored_sum``);
    goals conceded given last-3 conceded; result given last-3 scored. Without
    place: scored given the previous game's scored; conceded given the previous
    game's conceded. Null features and outcomes are dropped.
    """
    rows = panel.where(F.col("league_level") <= max_level)
    specs = [
        ("scored_by_last3_scored", True, "last3_scored", "goals_for",
         F.col("last3_scored") < max_scored_sum),
        ("conceded_by_last3_conceded", True, "last3_conceded", "goals_against", None),
        ("result_by_last3_scored", True, "last3_scored", "result", None),
        ("scored_by_prev_scored", False, "prev_goals_for", "goals_for", None),
        ("conceded_by_prev_conceded", False, "prev_goals_against", "goals_against", None),
    ]
    out = None
    for name, by_place, feature, outcome, extra in specs:
        sel = rows.where(F.col(feature).isNotNull() & F.col(outcome).isNotNull())
        if extra is not None:
            sel = sel.where(extra)
        place = F.col("game_place") if by_place else F.lit(None).cast("string")
        sel = sel.select(F.lit(name).alias("table_name"), place.alias("game_place"),
                         F.col(feature).cast("int").alias("feature"),
                         F.col(outcome).cast("string").alias("outcome"))
        out = sel if out is None else out.unionByName(sel)
    return conditional_frequency(out, ["table_name", "game_place", "feature"], ["outcome"])


def outcome_by_recent_goals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five recent-goals frequency tables for level 1-2 leagues, stacked."""
    return outcome_by_recent_goals(research_panel_from_tables(spark, base_dir))


def hot_cold_teams(today_panel: DataFrame, cold: int = 0, hot: int = 6,
                   max_level: int = 2) -> DataFrame:
    """Today's teams at levels <= ``max_level`` whose last three games had at most
    ``cold`` or at least ``hot`` goals, scored or conceded; one row per label."""
    rows = today_panel.where((F.col("games_order") == 0) & (F.col("league_level") <= max_level))
    labels = F.array(
        F.when(F.col("last3_scored") >= hot, F.lit("hot_attack")),
        F.when(F.col("last3_scored") == cold, F.lit("cold_attack")),
        F.when(F.col("last3_conceded") >= hot, F.lit("leaky_defence")),
        F.when(F.col("last3_conceded") == cold, F.lit("tight_defence")))
    return (rows.select("fixture_id", "team_id", "opponent_id", "last3_scored", "last3_conceded",
                        F.explode(F.filter(labels, lambda x: x.isNotNull())).alias("label"))
            .select("fixture_id", "team_id", "opponent_id", "label", "last3_scored",
                    "last3_conceded"))


def hot_cold_teams_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's level 1-2 teams with no goals or at least six in their last three games."""
    return hot_cold_teams(matchday_panel_from_tables(spark, base_dir))


def attack_vs_defence(teams: DataFrame) -> DataFrame:
    """Each hot attack with the opposing leaky defence in the same fixture, if any."""
    attacks = teams.where(F.col("label") == "hot_attack").select(
        "fixture_id", F.col("team_id").alias("attack_team_id"), "opponent_id", "last3_scored")
    defences = teams.where(F.col("label") == "leaky_defence").select(
        "fixture_id", F.col("team_id").alias("defence_team_id"),
        F.col("last3_conceded").alias("defence_last3_conceded"))
    cond = [attacks["fixture_id"] == defences["fixture_id"],
            attacks["opponent_id"] == defences["defence_team_id"]]
    return attacks.join(defences, cond, "left").select(
        attacks["fixture_id"], "attack_team_id", "last3_scored", "defence_team_id",
        "defence_last3_conceded")


def attack_vs_defence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's hot attacks paired with the opponent's leaky defence."""
    return attack_vs_defence(hot_cold_teams(matchday_panel_from_tables(spark, base_dir)))


def form_sheet(today_panel: DataFrame, last_n: int = 10) -> DataFrame:
    """One row per team and fixture today: the last ``last_n`` results as columns
    r1 (newest) .. rN, the last game's goals and the gap before it, level, rank
    and points.

    The gap shown is the one before the last finished game, not before today's.
    """
    today = today_panel.where(F.col("games_order") == 0).select(
        "team_id", "fixture_id", "league_id", "league_level", "rank", "points")
    past = today_panel.where((F.col("games_order") >= 1) & (F.col("games_order") <= last_n))
    wide = (past.groupBy("team_id")
            .pivot("games_order", list(range(1, last_n + 1)))
            .agg(F.first("result")))
    wide = wide.select("team_id", *[F.col(str(i)).alias(f"r{i}") for i in range(1, last_n + 1)])
    last = past.where(F.col("games_order") == 1).select(
        "team_id", F.col("goals_for").alias("goals_scored_lg"),
        F.col("goals_against").alias("goals_lost_lg"),
        F.col("days_since_last_game").alias("days_since_last_game"))
    return today.join(wide, "team_id", "left").join(last, "team_id", "left").select(
        "team_id", "fixture_id", "league_id", *[f"r{i}" for i in range(1, last_n + 1)],
        "goals_scored_lg", "goals_lost_lg", "days_since_last_game", "league_level", "rank",
        "points")


def form_sheet_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per team playing today with its last ten results, last game, level and standing."""
    return form_sheet(matchday_panel_from_tables(spark, base_dir))


# ---- league aggregates ---------------------------------------------------------------------

def league_goal_average(current: DataFrame, as_of: str = DEFAULT_AS_OF, days: int | None = 60) -> DataFrame:
    """Mean total goals (2 dp, half-up) and match count per league."""
    fin = finished_fixtures(current, as_of, days).where(
        F.col("goals_home").isNotNull() & F.col("goals_away").isNotNull())
    return fin.groupBy("league_id").agg(
        F.round(F.avg(F.col("goals_home") + F.col("goals_away")), 2).alias("avg_goals"),
        F.count(F.lit(1)).alias("n_matches"))


def league_goal_average_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean goals and match count per league over the last 60 days of finished fixtures."""
    cur = current_fixtures(read_table(spark, base_dir, "fixtures"))
    return league_goal_average(cur)


def league_scoring_profile(games: DataFrame) -> DataFrame:
    """Per league: mean, sum, exact median and max of goals for and against.

    The exact median keeps a count per distinct goal value, so its state stays
    small however many team-games a league has.
    """
    def stats(c: str, p: str):
        return [F.avg(c).alias(f"{p}_mean"),
                F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"{p}_sum"),
                F.median(c).cast("double").alias(f"{p}_median"),
                F.max(c).alias(f"{p}_max")]
    return games.groupBy("league_id").agg(*stats("goals_for", "gf"), *stats("goals_against", "ga"),
                                          F.count(F.lit(1)).alias("n"))


def league_scoring_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per league, mean, sum, median and maximum goals for and against per team-game."""
    cur = current_fixtures(read_table(spark, base_dir, "fixtures"))
    return league_scoring_profile(team_games(cur, DEFAULT_AS_OF, 100))


# ---- DuckDB reference text, used by the tests -------------------------------------------------

def team_games_cte(days: int | None) -> str:
    recent = ("" if days is None else
              f"AND CAST(fixture_date AS DATE) >= DATE '2025-05-31' - INTERVAL {days} DAY")
    return f"""
cur AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY polled_at DESC) AS rn
          FROM fixtures) q WHERE rn = 1),
fin AS (SELECT * FROM cur WHERE fixture_status_short IN ('FT', 'AET', 'PEN')
          AND league_id NOT IN (10, 666, 667) {recent}),
sides AS (
  SELECT fixture_id, teams_home_id AS team_id, teams_away_id AS opponent_id, league_id,
         fixture_date, 'H' AS game_place, goals_home AS goals_for, goals_away AS goals_against,
         score_halftime_home AS ht_for, score_halftime_away AS ht_against FROM fin
  UNION ALL
  SELECT fixture_id, teams_away_id, teams_home_id, league_id, fixture_date, 'A', goals_away,
         goals_home, score_halftime_away, score_halftime_home FROM fin),
tg AS (
  SELECT *, CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for < goals_against THEN 'L'
                 ELSE 'D' END AS result,
         CASE WHEN ht_for IS NULL OR ht_against IS NULL THEN NULL
              WHEN ht_for > ht_against THEN 'W' WHEN ht_for < ht_against THEN 'L'
              ELSE 'D' END AS ht_result,
         CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for < goals_against THEN 0
              ELSE 1 END AS pts
  FROM sides)
"""


TEAM_GAMES_SQL = "WITH " + team_games_cte(100) + """
SELECT fixture_id, team_id, opponent_id, league_id, fixture_date, game_place, goals_for,
       goals_against, result, ht_result, pts FROM tg
"""

_ODDS_LEVELS_CTE = """
odds AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY fixture_id
        ORDER BY polled_at, CASE bookmaker_id WHEN 4 THEN 1 WHEN 16 THEN 2 ELSE 3 END) AS rn
    FROM match_odds WHERE bookmaker_id IN (4, 16, 6)) q WHERE rn = 1),
lv AS (SELECT league_id, max(league_level) AS league_level FROM league_seasons GROUP BY league_id)
"""

_PREV3 = "PARTITION BY team_id ORDER BY fixture_date, fixture_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING"
_WA = "PARTITION BY team_id ORDER BY fixture_date, fixture_id"

RESEARCH_CTE = team_games_cte(100) + "," + _ODDS_LEVELS_CTE + f""",
rp AS (
  SELECT t.*,
    CAST(row_number() OVER (PARTITION BY team_id ORDER BY fixture_date DESC, fixture_id DESC) - 1
         AS INTEGER) AS games_order,
    CAST(row_number() OVER ({_WA}) - 1 AS INTEGER) AS games_order_rev,
    round(date_sub('hour', lag(fixture_date) OVER ({_WA}), fixture_date) / 24.0, 1)
      AS days_since_last_game,
    coalesce(lag(result, 1) OVER ({_WA}), 'NA') || coalesce(lag(result, 2) OVER ({_WA}), 'NA')
      || coalesce(lag(result, 3) OVER ({_WA}), 'NA') AS res_streak,
    CAST(CASE WHEN count(pts) OVER ({_PREV3}) = 3 THEN sum(pts) OVER ({_PREV3}) END AS INTEGER)
      AS sum_pts,
    lv.league_level,
    CASE WHEN game_place = 'H' THEN o.home ELSE o.away END AS own_price,
    CAST(round(o.home, 1) AS DECIMAL(8, 1)) AS home_price_1dp
  FROM tg t LEFT JOIN lv USING (league_id) LEFT JOIN odds o USING (fixture_id))
"""

RESEARCH_PANEL_SQL = "WITH " + RESEARCH_CTE + """
SELECT fixture_id, team_id, game_place, result, goals_for, goals_against, games_order,
       games_order_rev, days_since_last_game, res_streak, sum_pts, league_level, own_price,
       home_price_1dp FROM rp
"""


def _freq_sql(cte: str, source: str, given: list[str], outcome: list[str]) -> str:
    g = ", ".join(given)
    keys = ", ".join(given + outcome)
    part = " AND ".join(f"c.{x} IS NOT DISTINCT FROM t.{x}" for x in given)
    return f"""WITH {cte},
cells AS (SELECT {keys}, count(*) AS n FROM {source} GROUP BY ALL),
tot AS (SELECT {g}, sum(n) AS n_given FROM cells GROUP BY ALL)
SELECT {", ".join("c." + k for k in given + outcome)}, c.n, CAST(t.n_given AS BIGINT) AS n_given,
       c.n / t.n_given AS ratio
FROM cells c JOIN tot t ON {part}
"""


RESEARCH_PANEL_CONTEXT_SQL = "WITH " + RESEARCH_CTE + """,
tiers AS (
  SELECT league_id,
         arg_max(coalesce(CAST(league_level AS VARCHAR), league_type), season) AS league_tier
  FROM league_seasons WHERE season_end >= DATE '2025-05-31' - INTERVAL 21 DAY
  GROUP BY league_id),
lc AS (SELECT league_id, arg_max(country_code, season) AS country_code
       FROM league_seasons GROUP BY league_id),
rk AS (SELECT country_code, arg_max(fifa_rank, rank_date) AS fifa_rank,
              arg_max(confederation, rank_date) AS confederation
       FROM country_info WHERE rank_date <= DATE '2025-05-31' GROUP BY country_code),
newest AS (
  SELECT l.* FROM lineups l
  JOIN (SELECT fixture_id, team_id, max(polled_at) AS p FROM lineups GROUP BY ALL) m
    ON l.fixture_id = m.fixture_id AND l.team_id = m.team_id AND l.polled_at = m.p),
co AS (
  SELECT fixture_id, team_id, coach_id, coach_name FROM (
    SELECT *, row_number() OVER (PARTITION BY fixture_id, team_id
                                 ORDER BY coach_id IS NULL, coach_id NULLS FIRST,
                                          coach_name NULLS FIRST) AS rn_coach
    FROM newest) q
  WHERE rn_coach = 1)
SELECT rp.fixture_id, rp.team_id, game_place, result, goals_for, goals_against, games_order,
       games_order_rev, days_since_last_game, res_streak, sum_pts, league_level, own_price,
       home_price_1dp, tiers.league_tier, rk.fifa_rank, rk.confederation, co.coach_id,
       co.coach_name
FROM rp LEFT JOIN tiers USING (league_id) LEFT JOIN lc USING (league_id)
LEFT JOIN rk ON rk.country_code = lc.country_code
LEFT JOIN co ON co.fixture_id = rp.fixture_id AND co.team_id = rp.team_id
"""

FORM_POINTS_HISTOGRAM_SQL = "WITH " + RESEARCH_CTE + """
SELECT sum_pts, count(*) AS n FROM rp WHERE sum_pts IS NOT NULL GROUP BY sum_pts
"""

RESULT_BY_FORM_SQL = _freq_sql(RESEARCH_CTE, "rp", ["game_place", "sum_pts"], ["result"])

_PAIRS_LEFT = RESEARCH_CTE + """,
pairs AS (
  SELECT h.fixture_id, h.sum_pts AS home_pts, h.result,
         CAST(h.sum_pts - a.sum_pts AS INTEGER) AS pts_diff
  FROM (SELECT * FROM rp WHERE game_place = 'H' AND sum_pts IS NOT NULL) h
  LEFT JOIN (SELECT * FROM rp WHERE game_place = 'A') a USING (fixture_id))
"""
RESULT_BY_FORM_GAP_SQL = _freq_sql(_PAIRS_LEFT, "pairs", ["pts_diff"], ["result"])

PAIRS_CTE = RESEARCH_CTE + """,
pairs AS (
  SELECT h.fixture_id, h.sum_pts AS home_pts, h.result,
         CAST(h.sum_pts - a.sum_pts AS INTEGER) AS pts_diff
  FROM (SELECT * FROM rp WHERE game_place = 'H') h
  JOIN (SELECT * FROM rp WHERE game_place = 'A') a USING (fixture_id))
"""
FORM_MATCHUP_MODEL_SQL = _freq_sql(PAIRS_CTE, "pairs", ["home_pts", "pts_diff"], ["result"])

_HT_ROWS = RESEARCH_CTE + """,
ht AS (
  SELECT CASE WHEN ht_against = 1 THEN 'Y' ELSE 'N' END AS opp_ht_one,
         CASE WHEN goals_for + goals_against > 1 THEN 'Y' ELSE 'N' END AS over_1_5
  FROM rp WHERE game_place = 'H' AND ht_for = 0 AND ht_against IS NOT NULL)
"""
OVER15_BY_HALFTIME_SQL = _freq_sql(_HT_ROWS, "ht", ["opp_ht_one"], ["over_1_5"])

_STREAK_ROWS = RESEARCH_CTE + """,
st AS (SELECT * FROM rp WHERE games_order_rev >= 3)
"""
RESULT_BY_STREAK_SQL = _freq_sql(_STREAK_ROWS, "st", ["game_place", "res_streak"], ["result"])

_CLEAN_STREAK_ROWS = RESEARCH_CTE + f""",
rc AS (SELECT *, CASE WHEN count(goals_against) OVER ({_PREV3}) = 3
                      THEN sum(goals_against) OVER ({_PREV3}) END AS last3_conceded FROM rp),
cs AS (SELECT * FROM rc WHERE games_order_rev >= 3 AND last3_conceded = 0 AND league_level <= 2)
"""
RESULT_BY_STREAK_CLEAN_SHEETS_SQL = _freq_sql(_CLEAN_STREAK_ROWS, "cs",
                                              ["game_place", "res_streak"], ["result"])

LEAGUE_GOAL_AVERAGE_SQL = "WITH " + team_games_cte(60) + """
SELECT league_id, round(avg(goals_home + goals_away), 2) AS avg_goals, count(*) AS n_matches
FROM fin WHERE goals_home IS NOT NULL AND goals_away IS NOT NULL GROUP BY league_id
"""

LEAGUE_SCORING_PROFILE_SQL = "WITH " + team_games_cte(100) + """
SELECT league_id, avg(goals_for) AS gf_mean, CAST(coalesce(sum(goals_for), 0) AS BIGINT) AS gf_sum,
       CAST(median(goals_for) AS DOUBLE) AS gf_median, max(goals_for) AS gf_max,
       avg(goals_against) AS ga_mean, CAST(coalesce(sum(goals_against), 0) AS BIGINT) AS ga_sum,
       CAST(median(goals_against) AS DOUBLE) AS ga_median, max(goals_against) AS ga_max,
       count(*) AS n
FROM tg GROUP BY league_id
"""

_MATCHDAY_CTE = team_games_cte(60) + "," + _ODDS_LEVELS_CTE + """,
today AS (SELECT * FROM cur WHERE CAST(fixture_date AS DATE) = DATE '2025-05-31'),
today_sides AS (
  SELECT fixture_id, teams_home_id AS team_id, teams_away_id AS opponent_id, league_id,
         fixture_date, fixture_status_short, 'H' AS game_place FROM today
  UNION ALL
  SELECT fixture_id, teams_away_id, teams_home_id, league_id, fixture_date,
         fixture_status_short, 'A' FROM today),
rows_all AS (
  SELECT fixture_id, team_id, opponent_id, league_id, fixture_date, NULL AS fixture_status_short,
         game_place, goals_for, goals_against, result, pts, false AS is_today
  FROM tg WHERE team_id IN (SELECT team_id FROM today_sides)
    AND CAST(fixture_date AS DATE) < DATE '2025-05-31'
  UNION ALL
  SELECT fixture_id, team_id, opponent_id, league_id, fixture_date, fixture_status_short,
         game_place, NULL, NULL, NULL, NULL, true FROM today_sides),
ordered AS (
  SELECT *, CAST(CASE WHEN is_today THEN 0 ELSE row_number() OVER (PARTITION BY team_id, is_today
              ORDER BY fixture_date DESC, fixture_id DESC) END AS INTEGER) AS games_order
  FROM rows_all),
kept AS (SELECT * FROM ordered WHERE games_order <= 10),
md AS (
  SELECT k.*,
    coalesce(g1.result, 'NA') || coalesce(g2.result, 'NA') || coalesce(g3.result, 'NA') AS res_streak,
    CAST(g1.pts + g2.pts + g3.pts AS INTEGER) AS sum_pts,
    CAST(g1.goals_for + g2.goals_for + g3.goals_for AS INTEGER) AS last3_scored,
    CAST(g1.goals_against + g2.goals_against + g3.goals_against AS INTEGER) AS last3_conceded,
    s.rank, s.points, lv.league_level,
    CASE WHEN k.game_place = 'H' THEN o.home ELSE o.away END AS own_price, o.away AS away_price
  FROM kept k
  LEFT JOIN kept g1 ON g1.team_id = k.team_id AND g1.games_order = k.games_order + 1
  LEFT JOIN kept g2 ON g2.team_id = k.team_id AND g2.games_order = k.games_order + 2
  LEFT JOIN kept g3 ON g3.team_id = k.team_id AND g3.games_order = k.games_order + 3
  LEFT JOIN standings s ON s.league_id = k.league_id AND s.team_id = k.team_id
  LEFT JOIN lv ON lv.league_id = k.league_id LEFT JOIN odds o ON o.fixture_id = k.fixture_id)
"""

MATCHDAY_PANEL_SQL = "WITH " + _MATCHDAY_CTE + """
SELECT team_id, fixture_id, games_order, game_place, result, goals_for, goals_against, res_streak,
       sum_pts, rank, points, own_price FROM md
"""

_HOT_COLD_CTE = _MATCHDAY_CTE + """,
base AS (SELECT * FROM md WHERE games_order = 0 AND league_level <= 2),
hc AS (
  SELECT fixture_id, team_id, opponent_id, 'hot_attack' AS label, last3_scored, last3_conceded
  FROM base WHERE last3_scored >= 6
  UNION ALL SELECT fixture_id, team_id, opponent_id, 'cold_attack', last3_scored, last3_conceded
  FROM base WHERE last3_scored = 0
  UNION ALL SELECT fixture_id, team_id, opponent_id, 'leaky_defence', last3_scored, last3_conceded
  FROM base WHERE last3_conceded >= 6
  UNION ALL SELECT fixture_id, team_id, opponent_id, 'tight_defence', last3_scored, last3_conceded
  FROM base WHERE last3_conceded = 0)
"""

HOT_COLD_TEAMS_SQL = "WITH " + _HOT_COLD_CTE + "SELECT * FROM hc"

ATTACK_VS_DEFENCE_SQL = "WITH " + _HOT_COLD_CTE + """
SELECT a.fixture_id, a.team_id AS attack_team_id, a.last3_scored, d.team_id AS defence_team_id,
       d.last3_conceded AS defence_last3_conceded
FROM (SELECT * FROM hc WHERE label = 'hot_attack') a
LEFT JOIN (SELECT * FROM hc WHERE label = 'leaky_defence') d
  ON d.fixture_id = a.fixture_id AND d.team_id = a.opponent_id
"""

DOUBLE_CHANCE_VALUE_SQL = "WITH " + _MATCHDAY_CTE + """,
""" + RESEARCH_CTE.replace("cur AS", "cur_r AS").replace("FROM cur ", "FROM cur_r ").replace(
    "fin AS", "fin_r AS").replace("FROM fin", "FROM fin_r").replace("sides AS", "sides_r AS").replace(
    "FROM sides)", "FROM sides_r)").replace("tg AS", "tg_r AS").replace("FROM tg t", "FROM tg_r t").replace(
    "odds AS (", "odds_r AS (").replace("lv AS (", "lv_r AS (").replace("LEFT JOIN lv USING", "LEFT JOIN lv_r lv USING").replace(
    "LEFT JOIN odds o USING (fixture_id))", "LEFT JOIN odds_r o USING (fixture_id))").replace("rp AS", "rp_r AS") + """,
model AS (
  SELECT h.sum_pts AS home_pts, CAST(h.sum_pts - a.sum_pts AS INTEGER) AS pts_diff, h.result
  FROM (SELECT * FROM rp_r WHERE game_place = 'H') h
  JOIN (SELECT * FROM rp_r WHERE game_place = 'A') a USING (fixture_id)),
cells AS (SELECT home_pts, pts_diff, result, count(*) AS n FROM model GROUP BY ALL),
tot AS (SELECT home_pts, pts_diff, sum(n) AS n_given FROM cells GROUP BY ALL),
losses AS (SELECT c.home_pts, c.pts_diff, c.n / t.n_given AS loss_ratio FROM cells c JOIN tot t
           ON c.home_pts IS NOT DISTINCT FROM t.home_pts AND c.pts_diff IS NOT DISTINCT FROM t.pts_diff
           WHERE c.result = 'L'),
today_rows AS (SELECT * FROM md WHERE games_order = 0
               AND fixture_status_short IN ('NS', '1H', 'HT', '2H', 'FT')
               AND fixture_id IN (SELECT fixture_id FROM odds)),
tp AS (
  SELECT h.fixture_id, h.sum_pts AS home_pts, CAST(h.sum_pts - a.sum_pts AS INTEGER) AS pts_diff,
         h.away_price AS away
  FROM (SELECT * FROM today_rows WHERE game_place = 'H') h
  JOIN (SELECT * FROM today_rows WHERE game_place = 'A') a USING (fixture_id))
SELECT tp.fixture_id, tp.home_pts, tp.pts_diff, tp.away, 1 - l.loss_ratio AS calc_ratio_1x,
       1 - 1 / tp.away::DOUBLE AS odds_prob_1x,
       CASE WHEN 1 - l.loss_ratio <> 0 THEN 1 / (1 - l.loss_ratio) END AS calc_odds_1x,
       (1 - l.loss_ratio) - (1 - 1 / tp.away::DOUBLE) AS prob_diff
FROM tp LEFT JOIN losses l
  ON tp.home_pts IS NOT DISTINCT FROM l.home_pts AND tp.pts_diff IS NOT DISTINCT FROM l.pts_diff
"""
