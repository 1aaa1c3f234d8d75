"""Typed log tables from landed feed responses, one function per endpoint.

Each function takes the landed responses (``response_id, endpoint, polled_at,
request, body``), keeps ok envelopes of its endpoint, parses each item with a
fixed, lower-case schema (unknown fields ignored, missing fields null) and
flattens it. All of it is per-row work: no shuffle until a later job groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, IntegerType, LongType,
                               StringType, StructField, StructType)

from pitchside.functions.codes import EVENT_TS, LIVE
from pitchside.operators.dims import bounded_broadcast
from pitchside.operators.keyed import rows_at_global_latest
from pitchside.sources.envelopes import (flatten_structs, instant, ok_items, request_param,
                                         try_cast)


def _s(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


S, L, I, B = StringType(), LongType(), IntegerType(), BooleanType()
_PAIR = _s(("home", I), ("away", I))
_TEAM = _s(("id", L), ("name", S), ("logo", S), ("winner", B))

FIXTURE_ITEM = _s(
    ("fixture", _s(("id", L), ("referee", S), ("timezone", S), ("date", S), ("timestamp", L),
                   ("periods", _s(("first", L), ("second", L))),
                   ("venue", _s(("id", L), ("name", S), ("city", S))),
                   ("status", _s(("long", S), ("short", S), ("elapsed", I))))),
    ("league", _s(("id", L), ("name", S), ("country", S), ("logo", S), ("flag", S),
                  ("season", I), ("round", S))),
    ("teams", _s(("home", _TEAM), ("away", _TEAM))),
    ("goals", _PAIR),
    ("score", _s(("halftime", _PAIR), ("fulltime", _PAIR), ("extratime", _PAIR),
                 ("penalty", _PAIR))))

EVENT_ITEM = _s(
    ("time", _s(("elapsed", I), ("extra", I))),
    ("team", _s(("id", L), ("name", S), ("logo", S))),
    ("player", _s(("id", L), ("name", S))),
    ("assist", _s(("id", L), ("name", S))),
    ("type", S), ("detail", S), ("comments", S))

_VALUE = _s(("value", S), ("odd", S), ("handicap", S), ("main", B), ("suspended", B))
ODDS_ITEM = _s(
    ("league", _s(("id", L), ("name", S), ("country", S), ("season", I))),
    ("fixture", _s(("id", L), ("timezone", S), ("date", S), ("timestamp", L))),
    ("update", S),
    ("bookmakers", ArrayType(_s(("id", L), ("name", S),
                                ("bets", ArrayType(_s(("id", L), ("name", S),
                                                      ("values", ArrayType(_VALUE)))))))))

STATS_ITEM = _s(
    ("team", _s(("id", L), ("name", S))),
    ("statistics", ArrayType(_s(("type", S), ("value", S)))))

_PLAYER_SLOT = ArrayType(_s(("player", _s(("id", L), ("name", S), ("number", I), ("pos", S),
                                          ("grid", S)))))
LINEUP_ITEM = _s(
    ("team", _s(("id", L), ("name", S), ("logo", S))),
    ("coach", _s(("id", L), ("name", S), ("photo", S))),
    ("formation", S), ("startXI", _PLAYER_SLOT), ("substitutes", _PLAYER_SLOT))

_STANDING_ROW = _s(("rank", I), ("team", _s(("id", L), ("name", S))), ("points", I),
                   ("group", S), ("all", _s(("played", I))))
STANDINGS_ITEM = _s(("league", _s(("id", L), ("name", S), ("country", S), ("season", I),
                                  ("standings", ArrayType(ArrayType(_STANDING_ROW))))))

TOP_SCORER_ITEM = _s(
    ("player", _s(("id", L), ("name", S), ("photo", S))),
    ("statistics", ArrayType(_s(
        ("team", _s(("id", L), ("name", S), ("logo", S))),
        ("league", _s(("id", L), ("name", S), ("country", S), ("logo", S), ("flag", S),
                      ("season", I))),
        ("games", _s(("appearences", I))),
        ("goals", _s(("total", I)))))))

_COVERAGE = _s(("fixtures", _s(("events", B), ("lineups", B), ("statistics_fixtures", B),
                               ("statistics_players", B))),
               ("standings", B), ("players", B), ("top_scorers", B), ("odds", B))
LEAGUE_ITEM = _s(
    ("league", _s(("id", L), ("name", S), ("type", S), ("logo", S))),
    ("country", _s(("name", S), ("code", S), ("flag", S))),
    ("seasons", ArrayType(_s(("year", I), ("start", S), ("end", S), ("current", B),
                             ("coverage", _COVERAGE)))))

LIVE_ODDS_ITEM = _s(
    ("fixture", _s(("id", L), ("status", _s(("long", S), ("elapsed", I))))),
    ("league", _s(("id", L), ("season", I))),
    ("update", S),
    ("odds", ArrayType(_s(("id", L), ("name", S), ("values", ArrayType(_VALUE))))))


def _each(array: str) -> Column:
    """The entries of an array field, one row each.

    The optimiser adds a size filter below an explode of a plain field, which
    would parse the item again; it adds none below a computed array.
    """
    return F.explode(F.coalesce(array, F.array()))


def _items(raw: DataFrame, endpoint: str, schema: StructType) -> DataFrame:
    items = ok_items(raw, endpoint)
    return items.withColumn("item", F.from_json("item_json", schema))


# ---- fixtures -------------------------------------------------------------------------------

FIXTURE_LOG_COLUMNS = [
    "fixture_id", "fixture_referee", "fixture_timezone", "fixture_date", "fixture_timestamp",
    "fixture_periods_first", "fixture_periods_second", "fixture_venue_id", "fixture_venue_name",
    "fixture_venue_city", "fixture_status_long", "fixture_status_short",
    "fixture_status_elapsed", "league_id", "league_name", "league_country", "league_season",
    "league_round", "teams_home_id", "teams_home_name", "teams_home_winner", "teams_away_id",
    "teams_away_name", "teams_away_winner", "goals_home", "goals_away", "score_halftime_home",
    "score_halftime_away", "score_fulltime_home", "score_fulltime_away", "score_extratime_home",
    "score_extratime_away", "score_penalty_home", "score_penalty_away", "polled_at"]


def ingest_fixtures(raw: DataFrame) -> DataFrame:
    """One flat row per fixture item and poll, in the fixtures-log layout."""
    items = _items(raw, "fixtures", FIXTURE_ITEM)
    flat = flatten_structs(items.select("item.*", "polled_at"), drop=("logo", "flag"))
    return flat.withColumn("fixture_date", instant(F.col("fixture_date"))).select(
        *FIXTURE_LOG_COLUMNS)


# ---- incidents ------------------------------------------------------------------------------

def ingest_events(raw: DataFrame) -> DataFrame:
    """One row per incident; fixture id from the request, position as ``event_seq``."""
    items = _items(raw, "fixtures/events", EVENT_ITEM)
    return items.select(
        request_param("fixture").alias("fixture_id"), F.col("item_no").alias("event_seq"),
        F.col("item.time.elapsed").alias("time_elapsed"),
        F.col("item.time.extra").alias("time_extra"),
        F.col("item.team.id").alias("team_id"), F.col("item.team.name").alias("team_name"),
        F.col("item.player.id").alias("player_id"),
        F.col("item.player.name").alias("player_name"),
        F.col("item.assist.id").alias("assist_id"),
        F.col("item.assist.name").alias("assist_name"),
        F.col("item.type").alias("type"), F.col("item.detail").alias("detail"),
        F.col("item.comments").alias("comments"), "polled_at")


# ---- pre-match prices -----------------------------------------------------------------------

DEFAULT_MARKETS = ("Match Winner", "Corners Over Under")


def _price(text: Column) -> Column:
    return try_cast(text, "decimal(8,2)")


def ingest_odds_markets(raw: DataFrame, markets: Sequence[str] = DEFAULT_MARKETS) -> DataFrame:
    """Long table: fixture, league, bookmaker, market, selection, price, update, poll."""
    items = _items(raw, "odds", ODDS_ITEM)
    names = F.array(*[F.lit(m) for m in markets])
    books = items.select("polled_at", "item.fixture.id", "item.league.id", "item.update",
                         _each("item.bookmakers").alias("bk")).toDF(
        "polled_at", "fixture_id", "league_id", "update", "bk")
    bets = books.select("*", F.explode(F.filter("bk.bets", lambda b: F.array_contains(names, b["name"])))
                        .alias("bet"))
    vals = bets.select("*", _each("bet.values").alias("v"))
    return vals.select("fixture_id", "league_id", F.col("bk.id").alias("bookmaker_id"),
                       F.col("bet.name").alias("market"), F.col("v.value").alias("selection"),
                       _price(F.col("v.odd")).alias("price"),
                       instant(F.col("update")).alias("update_at"), "polled_at")


def ingest_match_odds(raw: DataFrame, market: str = "Match Winner") -> DataFrame:
    """Match Winner prices widened to home, draw, away: one row per item and bookmaker.

    The selections are picked from the bet's value array in place (no pivot,
    so no shuffle). A bookmaker without the market gives no row.
    """
    items = _items(raw, "odds", ODDS_ITEM)
    books = items.select("polled_at", F.col("item.fixture.id").alias("fixture_id"),
                         F.col("item.league.id").alias("league_id"),
                         F.col("item.update").alias("update"),
                         _each("item.bookmakers").alias("bk"))
    bet = F.get(F.filter("bk.bets", lambda b: b["name"] == market), 0)
    books = books.withColumn("bet", bet).where(F.col("bet").isNotNull())

    def pick(sel: str) -> Column:
        return _price(F.get(F.filter("bet.values", lambda v: v["value"] == sel), 0)["odd"])

    return books.select("fixture_id", "league_id", F.col("bk.id").alias("bookmaker_id"),
                        F.lit(market).alias("odd_type"), pick("Home").alias("home"),
                        pick("Draw").alias("draw"), pick("Away").alias("away"),
                        instant(F.col("update")).alias("update_at"), "polled_at")


# ---- team statistics ------------------------------------------------------------------------

TEAM_STAT_COLUMNS = ["ball_possession", "passes_prc", "total_shots", "blocked_shots",
                     "corner_kicks", "fouls", "goalkeeper_saves", "offsides", "passes_accurate",
                     "red_cards", "shots_insidebox", "shots_off_goal", "shots_on_goal",
                     "shots_outsidebox", "total_passes", "yellow_cards"]


def stat_label(type_text: Column) -> Column:
    """'Passes %' -> 'passes_prc', 'Ball Possession' -> 'ball_possession'."""
    return F.replace(F.replace(F.lower(type_text), F.lit(" "), F.lit("_")), F.lit("%"), F.lit("prc"))


def stat_value(value_text: Column) -> Column:
    """'%' removed, null made 0, then read as an integer."""
    return try_cast(F.coalesce(F.replace(value_text, F.lit("%"), F.lit("")), F.lit("0")), "int")


def widen_team_stats(items: DataFrame) -> DataFrame:
    """Statistics entries to one column per known counter; an absent entry stays null."""
    entries = F.transform("item.statistics", lambda s: F.struct(
        stat_label(s["type"]).alias("k"), s["value"].alias("v")))
    with_entries = items.withColumn("_e", entries)

    def counter(name: str) -> Column:
        hit = F.get(F.filter("_e", lambda e: e["k"] == name), 0)
        return F.when(hit.isNotNull(), stat_value(hit["v"])).alias(name)

    return with_entries.select(request_param("fixture").alias("fixture_id"),
                               F.col("item.team.id").alias("team_id"), "polled_at",
                               *[counter(c) for c in TEAM_STAT_COLUMNS])


def ingest_team_stats(raw: DataFrame) -> DataFrame:
    """One row per fixture, team and poll with the 16 integer counters."""
    return widen_team_stats(_items(raw, "fixtures/statistics", STATS_ITEM))


# ---- squads ---------------------------------------------------------------------------------

def ingest_lineups(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per fixture, team and player, typed 'startXI' or 'substitutes'.

    ``keep`` names further response columns to carry along, such as ``response_id``.
    """
    items = _items(raw, "fixtures/lineups", LINEUP_ITEM)
    tagged = F.concat(
        F.transform(F.coalesce("item.startXI", F.array()),
                    lambda p: F.struct(p["player"].alias("p"), F.lit("startXI").alias("type"))),
        F.transform(F.coalesce("item.substitutes", F.array()),
                    lambda p: F.struct(p["player"].alias("p"), F.lit("substitutes").alias("type"))))
    rows = items.select("request", "polled_at", "item", *keep, F.explode(tagged).alias("slot"))
    return rows.select(
        request_param("fixture").alias("fixture_id"), F.col("item.team.id").alias("team_id"),
        F.col("item.team.name").alias("team_name"), F.col("item.formation").alias("formation"),
        F.col("item.coach.id").alias("coach_id"), F.col("item.coach.name").alias("coach_name"),
        F.col("slot.p.id").alias("player_id"), F.col("slot.p.name").alias("player_name"),
        F.col("slot.p.number").alias("player_number"), F.col("slot.p.pos").alias("player_pos"),
        F.col("slot.type").alias("type"), "polled_at", *keep)


def ingest_coaches(lineup_rows: DataFrame) -> DataFrame:
    """Distinct fixture, team, coach and formation from ingested lineup rows."""
    return lineup_rows.select("fixture_id", "team_id", "team_name", "coach_id", "coach_name",
                              "formation").distinct()


# ---- standings, scorers, leagues ------------------------------------------------------------

def ingest_standings(raw: DataFrame, all_groups: bool = False) -> DataFrame:
    """League, team, rank and points rows of the first standings group (or all groups)."""
    items = _items(raw, "standings", STANDINGS_ITEM)
    groups = F.flatten("item.league.standings") if all_groups else F.get("item.league.standings", 0)
    rows = items.select("polled_at", "item", F.explode(groups).alias("r"))
    return rows.select(F.col("item.league.id").alias("league_id"),
                       F.col("item.league.season").alias("season"),
                       F.col("r.team.id").alias("team_id"), F.col("r.group").alias("group_name"),
                       F.col("r.rank").alias("rank"), F.col("r.points").alias("points"),
                       F.col("r.all.played").alias("played"), "polled_at")


def ingest_top_scorers(raw: DataFrame) -> DataFrame:
    """One row per player and statistics entry (a player who changed club has two)."""
    items = _items(raw, "players/topscorers", TOP_SCORER_ITEM)
    rows = items.select("polled_at", "item", _each("item.statistics").alias("st"))
    return rows.select(F.col("item.player.id").alias("player_id"),
                       F.col("item.player.name").alias("player_name"),
                       F.col("st.team.id").alias("team_id"),
                       F.col("st.league.id").alias("league_id"),
                       F.col("st.league.name").alias("league_name"),
                       F.col("st.league.country").alias("league_country"),
                       F.col("st.goals.total").alias("goals"),
                       F.col("st.games.appearences").alias("appearances"), "polled_at")


def ingest_leagues(raw: DataFrame) -> DataFrame:
    """One row per league and season with coverage flags (``current`` as is_current)."""
    items = _items(raw, "leagues", LEAGUE_ITEM)
    rows = items.select("polled_at", "item", _each("item.seasons").alias("s"))
    return rows.select(
        F.col("item.league.id").alias("league_id"), F.col("s.year").alias("season"),
        F.col("item.league.name").alias("league_name"),
        F.col("item.league.type").alias("league_type"),
        F.col("item.country.name").alias("country_name"),
        F.col("item.country.code").alias("country_code"),
        try_cast(F.col("s.start"), "date").alias("season_start"),
        try_cast(F.col("s.end"), "date").alias("season_end"),
        F.col("s.current").alias("is_current"),
        F.col("s.coverage.fixtures.events").alias("cov_events"),
        F.col("s.coverage.fixtures.lineups").alias("cov_lineups"),
        F.col("s.coverage.fixtures.statistics_fixtures").alias("cov_statistics"),
        F.col("s.coverage.standings").alias("cov_standings"),
        F.col("s.coverage.odds").alias("cov_odds"), "polled_at")


def ingest_live_odds(raw: DataFrame) -> DataFrame:
    """One row per in-play fixture, market and selection."""
    items = _items(raw, "odds/live", LIVE_ODDS_ITEM)
    markets = items.select("polled_at", "item", _each("item.odds").alias("m"))
    vals = markets.select("*", _each("m.values").alias("v"))
    return vals.select(F.col("item.fixture.id").alias("fixture_id"),
                       F.col("item.league.id").alias("league_id"),
                       F.col("m.id").alias("market_id"), F.col("m.name").alias("market"),
                       F.col("v.value").alias("selection"), F.col("v.handicap").alias("handicap"),
                       F.col("v.odd").try_cast("decimal(8,3)").alias("price"),
                       F.col("v.suspended").alias("suspended"),
                       instant(F.col("item.update")).alias("update_at"), "polled_at")


# ---- live scores ----------------------------------------------------------------------------

LIVE_SCORE_COLUMNS = ["fixture_id", "polled_at", "league_id", "status_short", "status_elapsed",
                      "goals_home", "goals_away", "home_team_id", "away_team_id"]


def live_scores(fixture_rows: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Score-snapshot rows of live fixtures in leagues with current statistics coverage.

    League-seasons are a fixed-size dimension, so the covered-league list is
    broadcast into a semi-join after a size check.
    """
    covered = (league_seasons.where(F.col("is_current").eqNullSafe(F.lit(True))
                                    & F.col("cov_statistics").eqNullSafe(F.lit(True)))
               .select("league_id").distinct())
    live = fixture_rows.where(F.col("fixture_status_short").isin(*LIVE)).join(
        bounded_broadcast(covered), "league_id", "left_semi")
    # On a stream the event-time column (a function of polled_at) joins the
    # de-duplication key, so the watermark expires that state.
    timed = [EVENT_TS] if EVENT_TS in fixture_rows.columns else []
    return live.select(
        "fixture_id", "polled_at", "league_id",
        F.col("fixture_status_short").alias("status_short"),
        F.col("fixture_status_elapsed").alias("status_elapsed"), "goals_home", "goals_away",
        F.col("teams_home_id").alias("home_team_id"),
        F.col("teams_away_id").alias("away_team_id"), *timed).dropDuplicates(
        ["fixture_id", "polled_at", *timed])


def live_set(scores: DataFrame) -> DataFrame:
    """Fixtures of the newest poll: the live set that replaces the previous one."""
    return rows_at_global_latest(scores, "polled_at").select("fixture_id", "league_id").distinct()
