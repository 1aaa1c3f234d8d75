"""Scheduled runs: analyses chained with the writes each schedule performs.

- ``live_alert_run`` (every few minutes): alert rows are appended to the alerts
  log once per fixture and poll, and the messages to publish are appended to
  the alert outbox once per fixture and poll.
- ``daily_settlement_run`` (once a day): the picks settled since yesterday are
  appended to the picks table once per fixture, and the day's summary sentence
  is appended to the summary outbox once per day.
- ``fit_and_score_run`` (by hand): the training panel is written; the form
  models are fitted from the written panel and stored; today's fixtures are
  scored against the stored matchup model into a value-bets table that
  replaces the previous one.
- ``first_goal_model_run``: the first-goal model is fitted and stored, and live
  one-goal matches are scored against the stored model.
- ``squads_run`` (near kick-off): the current squads and the coaches side table
  replace their previous versions.
- ``stored_odds_run`` (every few hours): the chosen pre-match price of each
  fixture not yet priced is appended to the stored prices; a stored price
  never changes.
- ``todays_board_run`` (every few minutes): today's fixtures replace the
  previous snapshot of the day's board.
- ``landed_load_run`` (every minute): of the responses landed since the last
  run, ok items go to the item log and bad responses to the quarantine table,
  and the fixtures (by kick-off date), incident, price, statistics and
  live-score logs get their rows; the live set is replaced by the newest poll's
  fixtures.
- ``venue_coordinates_run`` (daily): venues without stored coordinates are
  looked up in a gazetteer and the ones found are appended to the stored
  coordinates; the rest stay pending for the next run.
- ``live_incidents_run`` (every few minutes): the work list of live, covered
  fixtures and their current incidents replace the previous ones.
- ``fixture_history_run`` (after fixture loads): the history's days that new loads
  touch get a new version.
- ``statistics_run`` (daily): the changes between polls since the last run are
  appended, by match date.
- ``goal_pressure_run`` (by hand): the model of goals after shots.
- ``previews_run`` (daily): past games by site and the half-time table, with
  today's fixtures set against both.
- ``backtest_run`` (by hand): past matches scored by the home-or-draw model, and
  the model's and the market's squared error.
- ``score_review_run`` (daily): finished matches whose stored scores disagree.
- ``strikers_run`` (daily): each team's scorers, ranked.
- ``goal_chance_run`` (by hand): the chance that another goal follows, with its
  log loss on later matches.
- ``alert_returns_run`` (daily): what backing the favourites after alerts earned.
- ``followers_run`` (daily): the followers labelled new, lost or current.

Every output lives under ``store_root`` (a shared folder). Each write is an
idempotent append or a new version folder that readers switch to at once, so
a run can be repeated, or resumed after a lost executor or a failed job,
without duplicating or losing rows. Written tables also cut the lineage
between fitting and scoring: scoring reads the stored model, not its plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.codes import DEFAULT_AS_OF
from pitchside.operators.fixtures import current_fixtures, first_load_events
from pitchside.operators.odds import bookmaker_fallback
from pitchside.plans import alerts, audits, boards, chances, followers, form, live, players, previews, sequences, venues
from pitchside.plans.loads import upsert_history
from pitchside.sources import ingest
from pitchside.sources.envelopes import parse_envelopes, quarantine
from pitchside.sources.sinks import append_new_rows, read_if_exists, read_latest, write_version
from pitchside.sources.tables import read_table
from pitchside.streaming.runner import run_available_now, table_stream


def _root(store_root: str) -> str:
    return store_root.rstrip("/")


def live_alert_run(spark: SparkSession, base_dir: str, store_root: str, since: str | None = None) -> dict[str, str]:
    """Append new alert rows to the alerts log and new messages to the alert outbox.

    A schedule passes ``since``, a UTC time no later than any poll that may have
    landed after the previous run. Then only polls from then on are read: what was
    alerted before is known from a small table with a row for each recent fixture and score.
    """
    root = _root(store_root)
    rows = alerts.alerts_from_tables(spark, base_dir, ["league_country", "league_name"], since).persist()
    log, outbox, seen = f"{root}/alerts_log", f"{root}/alert_outbox", f"{root}/alerted_scores"
    try:
        append_new_rows(spark, rows.withColumn("alert_date", F.to_date("polled_at")), log,
                        ["fixture_id", "polled_at"], ["alert_date"], since="polled_at")
        scores = alerts.alerted_scores(rows)
        if (known := read_latest(spark, seen)) is not None:
            scores = alerts.merged_scores(known.unionByName(scores))
        scores = spark.read.parquet(write_version(alerts.recent_scores(scores), seen))
    finally:
        rows.unpersist()
    polls = alerts.polls_since(read_table(spark, base_dir, "score_snapshots"), since)
    append_new_rows(spark, alerts.only_alerts(scores, polls), outbox, ["fixture_id", "polled_at"], since="polled_at")
    return {"alerts_log": log, "alert_outbox": outbox}


def daily_settlement_run(spark: SparkSession, base_dir: str, store_root: str,
                         as_of: str = DEFAULT_AS_OF) -> dict[str, str]:
    """Append the picks settled since yesterday, and the day's summary sentence."""
    root = _root(store_root)
    settled = alerts.settled_from_tables(spark, base_dir, as_of, 1)
    picks = f"{root}/picks"
    append_new_rows(spark, settled.select(*alerts.SETTLED_COLUMNS, "fixture_date"), picks,
                    ["fixture_id"])
    summaries = f"{root}/summary_outbox"
    append_new_rows(spark, alerts.pick_summary_text(settled, as_of), summaries, ["summary_date"])
    return {"picks": picks, "summary_outbox": summaries}


def fit_and_score_run(spark: SparkSession, base_dir: str, store_root: str,
                      as_of: str = DEFAULT_AS_OF, days: int = 100) -> dict[str, str]:
    """Write the training panel, fit and store the form models, score today's fixtures."""
    root = _root(store_root)
    panel_path = write_version(
        form.research_panel_from_tables(spark, base_dir, as_of, days), f"{root}/research_panel")
    panel = spark.read.parquet(panel_path)
    paths = {"research_panel": panel_path}
    for name, fit in (("result_by_form", form.result_by_form),
                      ("result_by_form_gap", form.result_by_form_gap),
                      ("form_matchup_model", form.form_matchup_model),
                      ("result_by_streak", form.result_by_streak),
                      ("over15_by_halftime", form.over15_by_halftime)):
        paths[name] = write_version(fit(panel), f"{root}/models/{name}")
    model = read_latest(spark, f"{root}/models/form_matchup_model")
    today = form.matchday_panel_from_tables(spark, base_dir, as_of)
    paths["value_bets"] = write_version(form.double_chance_value(model, today),
                                        f"{root}/value_bets")
    return paths


def first_goal_model_run(spark: SparkSession, base_dir: str, store_root: str,
                         as_of: str = DEFAULT_AS_OF) -> dict[str, str]:
    """Fit and store the first-goal model, then score live matches against the stored model."""
    root = _root(store_root)
    cur = current_fixtures(read_table(spark, base_dir, "fixtures"))
    goals = sequences.goal_timeline(
        first_load_events(read_table(spark, base_dir, "match_events")), cur)
    odds = bookmaker_fallback(read_table(spark, base_dir, "match_odds"))
    model_path = write_version(sequences.over15_model(sequences.first_goals(goals, cur, odds,
                                                                            as_of)),
                               f"{root}/models/over15_model")
    model = spark.read.parquet(model_path)
    signals = write_version(sequences.over15_signals(model, goals, cur, odds),
                            f"{root}/over15_signals")
    return {"over15_model": model_path, "over15_signals": signals}


def squads_run(spark: SparkSession, base_dir: str, store_root: str) -> dict[str, str]:
    """Replace the current squads table and its coaches side table."""
    root = _root(store_root)
    latest = players.latest_lineups(read_table(spark, base_dir, "lineups"))
    return {"squads": write_version(players.squads(latest), f"{root}/squads"),
            "coaches": write_version(players.coaches(latest), f"{root}/coaches")}


def stored_odds_run(spark: SparkSession, base_dir: str, store_root: str) -> dict[str, str]:
    """Append the fallback price choice of each fixture that has no stored price yet."""
    path = f"{_root(store_root)}/stored_odds"
    append_new_rows(spark, bookmaker_fallback(read_table(spark, base_dir, "match_odds")), path,
                    ["fixture_id"])
    return {"stored_odds": path}


def todays_board_run(spark: SparkSession, base_dir: str, store_root: str) -> dict[str, str]:
    """Replace the snapshot of today's fixtures with their current rows."""
    board = boards.todays_fixture_board_job(spark, base_dir)
    return {"todays_board": write_version(board, f"{_root(store_root)}/todays_board")}


def venue_coordinates_run(spark: SparkSession, base_dir: str, store_root: str,
                          gazetteer: DataFrame) -> dict[str, str]:
    """Look up pending venues in ``gazetteer`` (addr, latitude, longitude) and append
    the ones found to the stored venue coordinates."""
    path = f"{_root(store_root)}/venue_coordinates"
    current = current_fixtures(read_table(spark, base_dir, "fixtures"))
    pending = venues.pending_venues(current, read_if_exists(spark, path))
    found = venues.resolve_coordinates(venues.venue_addresses(pending), gazetteer).where(
        F.col("latitude").isNotNull())
    append_new_rows(spark, found, path, venues.VENUE_KEYS)
    return {"venue_coordinates": path}


def landed_load_run(spark: SparkSession, base_dir: str, store_root: str) -> dict[str, str]:
    """Load the feed responses that no earlier run has loaded into the item, quarantine and typed logs.

    The run reads on from the stored position of its file stream, so it lists new
    files only. A run that fails is repeated from there; rows that it had stored
    are not stored again.
    """
    root = _root(store_root)
    paths = {name: f"{root}/{name}" for name in (
        "items", "quarantine", "fixtures_log", "events_log", "odds_log", "stats_log", "score_snapshots", "live_set")}
    seasons = read_table(spark, base_dir, "league_seasons")

    def load(raw: DataFrame, batch_id: int) -> None:
        store = lambda rows, name, keys, **how: append_new_rows(spark, rows, paths[name], keys, **how)
        parsed = parse_envelopes(raw).persist()
        try:
            store(parsed.where(F.col("status") == "ok"), "items", ["response_id", "item_no"])
            store(quarantine(parsed), "quarantine", ["response_id"])
        finally:
            parsed.unpersist()
        fixtures = ingest.ingest_fixtures(raw)
        store(fixtures.withColumn("kickoff_date", F.to_date("fixture_date")), "fixtures_log", ["fixture_id", "polled_at"],
              partition_by=["kickoff_date"], since="polled_at")
        store(ingest.ingest_events(raw), "events_log", ["fixture_id", "polled_at", "event_seq"], since="polled_at")
        odds = ingest.ingest_match_odds(raw)
        if not odds.isEmpty():
            store(odds, "odds_log", ["fixture_id", "bookmaker_id", "polled_at"], since="polled_at")
        store(ingest.ingest_team_stats(raw), "stats_log", ["fixture_id", "team_id", "polled_at"], since="polled_at")
        store(ingest.live_scores(fixtures, seasons), "score_snapshots", ["fixture_id", "polled_at"], since="polled_at")
        # The newest live poll is among these rows, unless no new response has live scores.
        recent = spark.read.parquet(paths["score_snapshots"]).where(F.col("polled_at") >= F.lit(raw.agg(F.min("polled_at")).first()[0]))
        if read_latest(spark, paths["live_set"]) is None or not recent.isEmpty():
            write_version(ingest.live_set(recent), paths["live_set"])

    run_available_now(table_stream(spark, base_dir, "feed_responses"), None, f"{root}/landed_position", foreach_batch=load)
    return paths


def fixture_history_run(spark: SparkSession, base_dir: str, store_root: str) -> dict[str, str]:
    """Merge the fixture loads that no earlier run has merged into the stored history, one current row for each fixture."""
    root = _root(store_root)
    fixtures = table_stream(spark, base_dir, "fixtures").select(*boards.HISTORY_COLUMNS)
    run_available_now(fixtures, None, f"{root}/fixture_history_position",
                      foreach_batch=lambda batch, _: upsert_history(spark, batch, f"{root}/fixture_history"))
    return {"fixture_history": f"{root}/fixture_history"}


def _replace(root: str, **tables: DataFrame) -> dict[str, str]:
    """Write each table as its new version under ``root``."""
    return {name: write_version(table, f"{root}/{name}") for name, table in tables.items()}


def live_incidents_run(spark: SparkSession, base_dir: str, store_root: str) -> dict[str, str]:
    """Replace the work list of live, covered fixtures and the table of their current incidents."""
    root = _root(store_root)
    current = current_fixtures(read_table(spark, base_dir, "fixtures"))
    todo = boards.live_event_loads(current, read_table(spark, base_dir, "league_seasons"))
    paths = _replace(root, live_event_loads=todo)
    todo = spark.read.parquet(paths["live_event_loads"])
    return paths | _replace(root, live_incidents=boards.live_incidents(todo, read_table(spark, base_dir, "match_events")))


def statistics_run(spark: SparkSession, base_dir: str, store_root: str) -> dict[str, str]:
    """Append the changes between polls since the previous run, partitioned by match date.

    Each team's latest poll is stored, so its next one continues from there and
    older polls are not read again. So a run must wait until both logs hold all polls up to its latest.
    """
    root = _root(store_root)
    stats, scores = [read_table(spark, base_dir, name) for name in ("stat_snapshots", "score_snapshots")]
    last = read_latest(spark, f"{root}/latest_team_polls")
    newest = last.agg(F.max("polled_at")).first()[0] if last is not None else None
    if newest is not None:
        stats, scores = [polls.where(F.col("polled_at") > F.lit(newest)) for polls in (stats, scores)]
    polls = live.align_stats(stats, scores).select(*live.POLL_COLUMNS)
    polls = polls if last is None else last.unionByName(polls)
    deltas = live.stat_deltas(polls)
    if newest is not None:
        deltas = deltas.where(F.col("polled_at") > F.lit(newest))
    matches = scores.groupBy("fixture_id").agg(F.to_date(F.min("fixture_date")).alias("match_date"))
    path = f"{root}/stat_deltas"
    append_new_rows(spark, deltas.join(matches, "fixture_id", "left"), path, ["fixture_id", "team_id", "polled_at"],
                    ["match_date"], since="polled_at")
    write_version(live.latest_team_polls(polls), f"{root}/latest_team_polls")
    return {"stat_deltas": path}


def goal_pressure_run(spark: SparkSession, base_dir: str, store_root: str) -> dict[str, str]:
    """Fit and store the model of goals after shots."""
    return _replace(f"{_root(store_root)}/models", goal_pressure_model=live.goal_pressure_model_job(spark, base_dir))


def previews_run(spark: SparkSession, base_dir: str, store_root: str, as_of: str = DEFAULT_AS_OF) -> dict[str, str]:
    """Store past games by site and the half-time table, then set today's fixtures against them."""
    root = _root(store_root)
    current = current_fixtures(read_table(spark, base_dir, "fixtures"))
    odds = bookmaker_fallback(read_table(spark, base_dir, "match_odds"))
    panel = form.research_panel_from_tables(spark, base_dir, as_of)
    paths = _replace(root, games_per_site=previews.games_per_site(current, as_of),
                     over15_by_halftime_and_price=previews.over15_by_halftime_and_price(panel, as_of))
    games, table = [spark.read.parquet(path) for path in paths.values()]
    return paths | _replace(root, home_away_form=previews.home_away_form(games, current, as_of),
                            halftime_over15_board=previews.halftime_over15_board(table, current, odds, as_of))


def backtest_run(spark: SparkSession, base_dir: str, store_root: str, as_of: str = DEFAULT_AS_OF) -> dict[str, str]:
    """Store the past matches scored by the home-or-draw model, and its error beside the market's."""
    root = _root(store_root)
    panel = form.research_panel_from_tables(spark, base_dir, as_of)
    paths = _replace(root, double_chance_backtest=previews.double_chance_backtest(panel, as_of))
    tested = spark.read.parquet(paths["double_chance_backtest"])
    return paths | _replace(root, backtest_errors=previews.backtest_errors(tested))


def score_review_run(spark: SparkSession, base_dir: str, store_root: str) -> dict[str, str]:
    """Replace the table of finished matches whose stored scores disagree."""
    return _replace(_root(store_root), score_review=audits.to_review(audits.reconcile_final_scores_job(spark, base_dir)))


def followers_run(spark: SparkSession, base_dir: str, store_root: str) -> dict[str, str]:
    """Replace the followers table with the labelled accounts of the two latest snapshots."""
    return _replace(_root(store_root), followers=followers.follower_churn_job(spark, base_dir))


def strikers_run(spark: SparkSession, base_dir: str, store_root: str) -> dict[str, str]:
    """Replace the strikers table."""
    return _replace(_root(store_root), strikers=players.striker_ranking_job(spark, base_dir))


def goal_chance_run(spark: SparkSession, base_dir: str, store_root: str, as_of: str = DEFAULT_AS_OF) -> dict[str, str]:
    """Store the chances of another goal, and their log loss on the last 30 days beside that of the overall rate."""
    root = _root(store_root)
    before, since = chances.goal_polls_from_tables(spark, base_dir, as_of)
    paths = _replace(f"{root}/models", next_goal_chance=chances.goal_table(before))
    table = spark.read.parquet(paths["next_goal_chance"])
    rate = table.where(F.col("status_short").isNull()).select("chance").scalar()
    return paths | _replace(root, next_goal_losses=chances.log_losses(chances.with_chance(since, table).withColumn("constant", rate)))


def alert_returns_run(spark: SparkSession, base_dir: str, store_root: str) -> dict[str, str]:
    """Replace the returns of backing the favourites after alerts, and their totals by side."""
    root = _root(store_root)
    paths = _replace(root, alert_returns=chances.alert_returns_job(spark, base_dir))
    return paths | _replace(root, returns_by_side=chances.returns_by_side(spark.read.parquet(paths["alert_returns"])))
