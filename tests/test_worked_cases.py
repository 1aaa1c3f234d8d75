"""Hand-worked cases for thresholds, nulls, ties and ordering rules.

Every input row here (fixtures, polls, prices, incidents, envelopes, picks) is
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pitchside.functions.outcomes import minute_bucket_stop
from pitchside.functions.pricing import favourite_side, round_price_1dp, with_price_shares
from pitchside.operators.fixtures import first_load_events, league_dim
from pitchside.operators.frequency import conditional_frequency
from pitchside.operators.odds import bookmaker_fallback, unpriced_only
from pitchside.plans import form, live, sequences
from pitchside.plans.followers import follower_churn
from tests.builders import (EVENT_SCHEMA, FIXTURE_SCHEMA, LEAGUE_SCHEMA, ODDS_SCHEMA,
                            SCORE_SCHEMA, T0, fixture, league, odds, score, ts)


def test_price_shares_and_favourite(spark):
    df = spark.createDataFrame(
        [(Decimal("1.38"), Decimal("4.35"), Decimal("7.50")),
         (Decimal("1.41"), Decimal("3.59"), Decimal("5.00")),
         (Decimal("1.42"), Decimal("3.58"), Decimal("5.00")),
         (Decimal("5.00"), Decimal("3.29"), Decimal("1.71"))],
        "home decimal(8,2), draw decimal(8,2), away decimal(8,2)")
    rows = with_price_shares(df).withColumn("fav", favourite_side()).collect()
    assert [round(rows[0][c], 2) for c in ("prc_home", "prc_draw", "prc_away")] == [10.43, 32.88, 56.69]
    assert [r["fav"] for r in rows] == ["H", "H", "N", "A"]


def test_bookmaker_fallback_first_quote_wins(spark):
    run1 = [odds(1, 2.0, 3.0, 4.0, bookmaker=16, polled=ts(0)), odds(1, 2.1, 3.0, 4.0, bookmaker=6, polled=ts(0))]
    run2 = [odds(1, 1.9, 3.0, 4.0, bookmaker=4, polled=ts(1)), odds(1, 1.0, 1.0, 1.0, bookmaker=8, polled=ts(-1))]
    chosen = bookmaker_fallback(spark.createDataFrame(run1 + run2, ODDS_SCHEMA)).collect()
    assert [(r.fixture_id, r.bookmaker_id) for r in chosen] == [(1, 16)]
    stored = bookmaker_fallback(spark.createDataFrame(run1, ODDS_SCHEMA))
    assert unpriced_only(spark.createDataFrame(run2, ODDS_SCHEMA), stored).count() == 0


def test_conditional_frequency_null_groups(spark):
    df = spark.createDataFrame([(None, "W"), (None, "L"), (3, "W")], "sum_pts int, result string")
    got = [(r.sum_pts, r.result, r.ratio) for r in
           conditional_frequency(df, ["sum_pts"], ["result"]).collect()]
    got = sorted(got, key=lambda t: (t[0] is not None, t[0] or 0, t[1]))
    assert got == [(None, "L", 0.5), (None, "W", 0.5), (3, "W", 1.0)]


def _form_history(spark):
    # One team (10): 2-0, 1-1, 0-3, 4-1 at home, then today's fixture.
    day = dt.datetime(2025, 5, 31, 12, 0)
    ago = [day - dt.timedelta(days=k) for k in (40, 30, 20, 10)]
    rows = [fixture(1, 10, 20, 2, 0, ago[0]), fixture(2, 10, 21, 1, 1, ago[1]),
            fixture(3, 10, 22, 0, 3, ago[2]), fixture(4, 10, 23, 4, 1, ago[3]),
            fixture(5, 10, 24, None, None, dt.datetime(2025, 5, 31, 19, 0), status="NS",
                    polled=dt.datetime(2025, 5, 31, 17, 0))]
    return spark.createDataFrame(rows, FIXTURE_SCHEMA)


def test_streak_form_and_rolling_goals(spark):
    cur = _form_history(spark)
    leagues = league_dim(spark.createDataFrame([league(1)], LEAGUE_SCHEMA))
    empty_odds = bookmaker_fallback(spark.createDataFrame([], ODDS_SCHEMA))
    standings = spark.createDataFrame([], "league_id long, team_id long, rank int, points int")
    panel = form.matchday_panel(cur, leagues, empty_odds, standings, days=60)
    rows = sorted(panel.where("team_id = 10").collect(), key=lambda r: -r.games_order)
    assert [r.games_order for r in rows] == [4, 3, 2, 1, 0]
    assert [r.res_streak for r in rows] == ["NANANA", "WNANA", "DWNA", "LDW", "WLD"]
    assert [r.sum_pts for r in rows] == [None, None, None, 4, 4]
    assert [r.last3_scored for r in rows][-2:] == [3, 5]
    assert [r.last3_conceded for r in rows][-2:] == [4, 5]


def test_matchday_panel_with_two_fixtures_of_one_team(spark):
    # Team 10 won 2-0, 3-0 and 1-0, has finished one game today and plays another.
    noon = dt.datetime(2025, 5, 31, 12, 0)
    ago = [noon - dt.timedelta(days=k) for k in (30, 20, 10)]
    cur = spark.createDataFrame(
        [fixture(1, 10, 20, 2, 0, ago[0]), fixture(2, 10, 21, 3, 0, ago[1]), fixture(3, 10, 22, 1, 0, ago[2]),
         fixture(4, 10, 23, 0, 5, noon),
         fixture(5, 10, 24, None, None, dt.datetime(2025, 5, 31, 20, 0), status="NS")], FIXTURE_SCHEMA)
    leagues = league_dim(spark.createDataFrame([league(1)], LEAGUE_SCHEMA))
    # Fixture 5 has a stored price without its home side.
    prices = bookmaker_fallback(spark.createDataFrame([odds(4, 1.5, 4.0, 5.0), odds(5, 1.5, 4.0, 5.0)], ODDS_SCHEMA)
                                .withColumn("home", F.when(F.col("fixture_id") != 5, F.col("home"))))
    standings = spark.createDataFrame([], "league_id long, team_id long, rank int, points int")
    panel = form.matchday_panel(cur, leagues, prices, standings, days=60)
    rows = {r.fixture_id: r for r in panel.where("team_id = 10").collect()}
    assert {k: r.games_order for k, r in rows.items()} == {1: 3, 2: 2, 3: 1, 4: 0, 5: 0}
    for today in (rows[4], rows[5]):
        assert (today.result, today.goals_for, today.res_streak, today.sum_pts) == (None, None, "WWW", 9)
        assert (today.last3_scored, today.last3_conceded) == (6, 0)
    labels = {(r.fixture_id, r.label) for r in form.hot_cold_teams(panel).where("team_id = 10").collect()}
    assert labels == {(f, x) for f in (4, 5) for x in ("hot_attack", "tight_defence")}
    model = spark.createDataFrame([], "home_pts int, pts_diff int, result string, ratio double")
    assert {r.fixture_id for r in form.double_chance_value(model, panel).collect()} == {4, 5}


def test_days_since_last_game_whole_hours(spark):
    a = dt.datetime(2025, 5, 1, 10, 0)
    b = a + dt.timedelta(hours=85, minutes=59)
    cur = spark.createDataFrame([fixture(1, 10, 20, 1, 0, a), fixture(2, 10, 21, 1, 0, b)],
                                FIXTURE_SCHEMA)
    games = form.with_form(form.team_games(cur, days=None)).where("team_id = 10")
    got = [r.days_since_last_game for r in games.orderBy("fixture_date").collect()]
    assert got == [None, 3.5]


def test_team_games_null_score_is_draw(spark):
    cur = spark.createDataFrame([fixture(1, 10, 20, None, None, ts(-1), ht=(0, None))],
                                FIXTURE_SCHEMA)
    rows = form.team_games(cur, days=None).collect()
    assert sorted((r.game_place, r.result, r.ht_result, r.pts) for r in rows) == [
        ("A", "D", None, 1), ("H", "D", None, 1)]


def _goal_events(spark, goals):
    rows = [(1, i, m, x, team, 1000 + i, None, "Goal", "Normal Goal", T0)
            for i, (m, x, team) in enumerate(goals)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_goal_timeline_running_score_and_path(spark):
    cur = spark.createDataFrame([fixture(1, 10, 20, 2, 1, ts(-5))], FIXTURE_SCHEMA)
    ev = _goal_events(spark, [(45, 2, 10), (10, None, 10), (45, None, 20)])
    goals = sequences.goal_timeline(first_load_events(ev), cur)
    got = [(r.goal_no, r.side, r.score_label) for r in goals.orderBy("goal_no").collect()]
    assert got == [(1, "H", "1-0"), (2, "A", "1-1"), (3, "H", "2-1")]
    totals = spark.createDataFrame([(1,)], "total long")
    paths = sequences.goal_paths(goals, totals).collect()
    assert [(p.path, p.n, p.prc_scored, p.prc_total) for p in paths] == [("H-A-H", 1, 100.0, 100.0)]
    gap = sequences.second_goal_gap(goals, cur.select("fixture_id")).collect()
    assert [(g.first_minute, g.second_minute, g.gap) for g in gap] == [(10, 45, 35)]


def test_first_load_only(spark):
    rows = [(1, 0, 10, None, 10, 1, None, "Goal", "Normal Goal", T0),
            (1, 0, 10, None, 10, 1, None, "Goal", "Normal Goal", T0),
            (1, 0, 12, None, 20, 2, None, "Goal", "Normal Goal", T0 + dt.timedelta(days=2))]
    got = first_load_events(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert [(r.time_elapsed, r.team_id) for r in got] == [(10, 10)]


def _reds(fid, reds, goals):
    rows = [(fid, i, m, None, 10, 1, None, "Card", "Red Card", T0) for i, m in enumerate(reds)]
    rows += [(fid, 10 + i, m, None, 10, 1, None, "Goal", "Normal Goal", T0) for i, m in enumerate(goals)]
    return rows


def test_goal_after_second_red(spark):
    rows = (_reds(1, [20, 60], [80]) + _reds(2, [20, 60], [30]) + _reds(3, [20, 70], [80])
            + _reds(4, [20], [80]))
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    out = sequences.goal_after_red(sequences.red_card_timeline(ev)).collect()
    assert sorted((r.goal_after, r.n) for r in out) == [("N", 1), ("Y", 1)]


def test_minute_buckets_and_price_rounding(spark):
    df = spark.createDataFrame([(5, Decimal("1.25")), (6, Decimal("1.24")), (45, None), (46, None)],
                               "m int, p decimal(8,2)")
    got = df.select(minute_bucket_stop(F.col("m")).alias("s"),
                    round_price_1dp(F.col("p")).alias("p")).collect()
    assert [r.s for r in got] == [5, 10, 45, 50]
    assert got[0].p == Decimal("1.3") and got[1].p == Decimal("1.2")


def test_over15_model_accumulates_from_shortest_price(spark):
    rows = [(i, "H", 3, Decimal(p), Decimal("9.00"), t) for i, (p, t) in enumerate(
        [("1.20", 2), ("1.20", 3), ("1.30", 1), ("1.40", 2), ("1.40", 1)])]
    firsts = spark.createDataFrame(rows, "fixture_id long, side string, time_elapsed int, "
                                         "home decimal(8,2), away decimal(8,2), total_goals int")
    m = sequences.over15_model(firsts).where("basis = 'home'").orderBy("price").collect()
    assert [(str(r.price), r.ratio_cum) for r in m] == [("1.2", 1.0), ("1.4", 0.75)]
    k = sequences.over15_model(firsts, keep_zero_cells=True).where("basis = 'home'").orderBy("price")
    assert [round(r.ratio_cum, 4) for r in k.collect()] == [1.0, round(2 / 3, 4), 0.6]


def test_double_chance_value(spark):
    model = spark.createDataFrame([(4, 1, "L", 1, 4, 0.25), (4, 1, "W", 3, 4, 0.75)],
                                  "home_pts int, pts_diff int, result string, n long, n_given long, ratio double")
    panel = spark.createDataFrame(
        [(7, "H", 0, "NS", 4, None, Decimal("1.50"), Decimal("5.00")),
         (7, "A", 0, "NS", 3, None, Decimal("5.00"), Decimal("5.00"))],
        "fixture_id long, game_place string, games_order int, fixture_status_short string, "
        "sum_pts int, result string, own_price decimal(8,2), away_price decimal(8,2)")
    r = form.double_chance_value(model, panel.withColumn("is_priced", F.lit(True))).collect()[0]
    assert (r.calc_ratio_1x, round(r.odds_prob_1x, 2), round(r.calc_odds_1x, 3),
            round(r.prob_diff, 2)) == (0.75, 0.8, 1.333, -0.05)


def test_stat_deltas_drop_repeated_halftime(spark):
    polls = [("1H", 3), ("HT", 4), ("HT", 5), ("2H", 7)]
    stats = spark.createDataFrame(
        [(1, 100, ts(0, 10 * i), 1, 10 * i, 0, 0, v, v) + (0,) * 12 for i, (_, v) in enumerate(polls)],
        "fixture_id long, team_id long, polled_at timestamp_ntz, league_id long, minute int, "
        "ball_possession int, passes_prc int, total_shots int, blocked_shots int, corner_kicks int, "
        "fouls int, goalkeeper_saves int, offsides int, passes_accurate int, red_cards int, "
        "shots_insidebox int, shots_off_goal int, shots_on_goal int, shots_outsidebox int, "
        "total_passes int, yellow_cards int")
    scores = spark.createDataFrame([score(1, ts(0, 10 * i), 0, 0, status=s) for i, (s, _) in
                                    enumerate(polls)], SCORE_SCHEMA)
    d = live.stat_deltas(live.align_stats(stats, scores)).orderBy("polled_at").collect()
    assert [r.d_total_shots for r in d] == [None, 1, 3]


def test_follower_churn(spark):
    d = [dt.date(2025, 5, 28), dt.date(2025, 5, 29), dt.date(2025, 5, 30), dt.date(2025, 5, 31)]
    rows = [(d[0], "1", "a", None), (d[1], "1", "a", None), (d[2], "1", "a", None),
            (d[0], "2", "b", "en"), (d[2], "2", "b", "en"), (d[3], "2", "b2", "en"),
            (d[3], "3", "c", "it")]
    snaps = spark.createDataFrame(rows, "snapshot_date date, user_id string, screen_name string, lang string")
    got = {r.user_id: (r.status, r.screen_name, r.follow_date) for r in
           follower_churn(snaps, "2025-05-30", "2025-05-31").collect()}
    assert got == {"1": ("Lost", "a", d[0]), "2": ("Current", "b2", d[2]), "3": ("New", "c", d[3])}


@pytest.mark.parametrize("body,status", [
    ('{"get":"x","parameters":{},"errors":[],"results":1,"paging":{"current":1,"total":1},'
     '"response":[{"a":1}]}', "ok"),
    ('{"get":"x","parameters":{},"errors":[],"results":0,"paging":{"current":1,"total":1},'
     '"response":[]}', "empty"),
    ('{"get":"x","parameters":{},"errors":{"requests":"Too many"},"results":0,"response":[]}', "error"),
    ('{"success":1,"pager":{"page":1},"results":[{"id":"x"}]}', "error"),
    ('{"get":"x","parameters":{},"errors":[],"results":1,"response":[{"a":', "error"),
])
def test_envelope_classification(spark, body, status):
    from pitchside.sources.envelopes import parse_envelopes
    raw = spark.createDataFrame([(1, "x", T0, "{}", body)],
                                "response_id long, endpoint string, polled_at timestamp_ntz, "
                                "request string, body string")
    rows = parse_envelopes(raw).collect()
    assert [r.status for r in rows] == [status]
    assert (rows[0].item_json is not None) == (status == "ok")


def test_team_stat_cleaning(spark):
    from pitchside.sources.ingest import ingest_team_stats
    body = ('{"get":"fixtures/statistics","parameters":{"fixture":"9"},"errors":[],"results":1,'
            '"response":[{"team":{"id":5},"statistics":[{"type":"Ball Possession","value":"55%"},'
            '{"type":"Red Cards","value":null},{"type":"Passes %","value":"81%"},'
            '{"type":"expected_goals","value":"1.2"}]}]}')
    raw = spark.createDataFrame([(1, "fixtures/statistics", T0, '{"fixture":"9"}', body)],
                                "response_id long, endpoint string, polled_at timestamp_ntz, "
                                "request string, body string")
    r = ingest_team_stats(raw).collect()[0]
    assert (r.fixture_id, r.team_id, r.ball_possession, r.red_cards, r.passes_prc, r.fouls) == (
        9, 5, 55, 0, 81, None)


def test_dimension_broadcast_only_within_bound(spark):
    from pitchside.operators.dims import bounded_broadcast
    fact = spark.range(1000).withColumn("league_id", F.col("id") % 3)
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "league_id long, tag string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        def plan(d):
            return fact.join(d, "league_id", "left")._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan(bounded_broadcast(dim, max_rows=3))
        assert "BroadcastHashJoin" not in plan(bounded_broadcast(dim, max_rows=2))
        assert fact.join(bounded_broadcast(dim, max_rows=2), "league_id", "left").count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_instants_stored_as_utc_in_any_session_zone(spark):
    from pitchside.sources.envelopes import instant
    # Made-up kick-off texts with offsets, one at a daylight-saving switch.
    df = spark.createDataFrame([("2025-05-31T18:00:00+02:00",), ("2025-01-15T23:30:00-05:00",),
                                ("2025-03-30T01:30:00+00:00",), ("not a time",)], "t string")
    want = [dt.datetime(2025, 5, 31, 16, 0), dt.datetime(2025, 1, 16, 4, 30),
            dt.datetime(2025, 3, 30, 1, 30), None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Europe/Rome", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert [r[0] for r in df.select(instant(F.col("t"))).collect()] == want, tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_event_time_is_the_utc_instant_in_any_session_zone(spark):
    from pitchside.streaming.runner import utc_instant
    # Made-up poll times, two of them inside daylight-saving switches in Rome.
    polls = [dt.datetime(2025, 5, 31, 16, 0), dt.datetime(2025, 3, 30, 2, 30, 5, 123456),
             dt.datetime(2025, 10, 26, 1, 30, 59, 999999)]
    df = spark.createDataFrame([(p,) for p in polls], "polled_at timestamp_ntz")
    want = [int((p - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)) for p in polls]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Europe/Rome", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = [r[0] for r in df.select(F.unix_micros(utc_instant(F.col("polled_at")))).collect()]
            assert got == want, tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_form_sheet_newest_result_first(spark):
    panel = spark.createDataFrame([
        # team 1 plays today; it lost 0-2 last time, four days after a 3-1 win
        (1, 30, 7, 1, 4, 20, 0, None, None, None, 2.0),
        (1, 20, 7, 1, 4, 20, 1, "L", 0, 2, 4.0),
        (1, 10, 7, 1, 4, 20, 2, "W", 3, 1, None),
        (2, 30, 7, 1, None, None, 0, None, None, None, None)],
        "team_id long, fixture_id long, league_id long, league_level int, rank int, points int, games_order int, "
        "result string, goals_for int, goals_against int, days_since_last_game double")
    one, two = form.form_sheet(panel, last_n=3).orderBy("team_id").collect()
    assert tuple(one) == (1, 30, 7, "L", "W", None, 0, 2, 4.0, 1, 4, 20)
    assert tuple(two) == (2, 30, 7, None, None, None, None, None, None, 1, None, None)


def test_outcome_by_recent_goals_tables(spark):
    panel = spark.createDataFrame([
        (1, "H", "W", 2, 0, 3, 1, 1, 0),
        (2, "H", "L", 0, 1, 3, 1, 1, None),
        (1, "A", "D", 1, 1, 4, None, None, None),  # four goals: not in the scored table
        (3, "H", "W", 5, 0, 3, 1, 1, 0)],           # third level: in no table
        "league_level int, game_place string, result string, goals_for int, goals_against int, last3_scored int, "
        "last3_conceded int, prev_goals_for int, prev_goals_against int")
    rows = {tuple(r)[:4]: (r.n, r.n_given) for r in form.outcome_by_recent_goals(panel).collect()}
    assert rows == {
        ("scored_by_last3_scored", "H", 3, "2"): (1, 2), ("scored_by_last3_scored", "H", 3, "0"): (1, 2),
        ("conceded_by_last3_conceded", "H", 1, "0"): (1, 2), ("conceded_by_last3_conceded", "H", 1, "1"): (1, 2),
        ("result_by_last3_scored", "H", 3, "W"): (1, 2), ("result_by_last3_scored", "H", 3, "L"): (1, 2),
        ("result_by_last3_scored", "A", 4, "D"): (1, 1),
        ("scored_by_prev_scored", None, 1, "2"): (1, 2), ("scored_by_prev_scored", None, 1, "0"): (1, 2),
        ("conceded_by_prev_conceded", None, 0, "0"): (1, 1)}


def test_coordinates_try_name_and_city_then_name_then_city_and_country(spark):
    from pitchside.plans import venues
    named = spark.createDataFrame([(i, f"Park {i}", f"Town {i}", "Arvenia") for i in (1, 2, 3, 4)],
                                  "fixture_venue_id long, fixture_venue_name string, fixture_venue_city string, "
                                  "league_country string")
    gazetteer = spark.createDataFrame([
        ("Park 1, Town 1", 1.0, 1.0), ("Park 1", 9.0, 9.0), ("Park 2", 2.0, 2.0), ("Town 2, Arvenia", 9.0, 9.0),
        ("Town 3, Arvenia", 3.0, 3.0)], "addr string, latitude double, longitude double")
    found = venues.resolve_coordinates(venues.venue_addresses(named), gazetteer).orderBy("fixture_venue_id").collect()
    assert [(r.latitude, r.matched_on) for r in found] == [
        (1.0, "name_city"), (2.0, "name"), (3.0, "city_country"), (None, None)]


def test_backtest_uses_only_earlier_days(spark):
    # Four earlier matches of one form cell, one lost at home; then two on one day at 5.00.
    results = ["W", "D", "L", "W", "L", "W"]
    rows = []
    for i, result in enumerate(results):
        day = dt.datetime(2025, 5, min(10 + i, 14), 12 + i)
        for place in ("H", "A"):
            rows.append((i, place, day, 3, result if place == "H" else "D", Decimal("5.00") if i > 3 else None))
    panel = spark.createDataFrame(rows, "fixture_id long, game_place string, fixture_date timestamp_ntz, sum_pts int, "
                                        "result string, away_price decimal(8,2)")
    from pitchside.plans.previews import double_chance_backtest
    got = [(r.fixture_id, r.n_cell, r.calc_ratio_1x, round(r.odds_prob_1x, 9), round(r.prob_diff, 9), r.hit_1x)
           for r in double_chance_backtest(panel).orderBy("fixture_id").collect()]
    assert got == [(4, 4, 0.75, 0.8, -0.05, False), (5, 4, 0.75, 0.8, -0.05, True)]


def test_goal_pressure_worked_case(spark):
    polls = spark.createDataFrame([(1, 100, "1H", ts(0, m), shots, goals) for m, shots, goals in
                                   ((0, 1, 0), (10, 3, 0), (20, 3, 1))],
                                  "fixture_id long, team_id long, status_short string, polled_at timestamp_ntz, "
                                  "shots_on_goal int, goals int")
    assert [tuple(r) for r in live.goal_pressure_model(polls).collect()] == [(2, "Y", 1, 1, 1.0)]


@pytest.mark.parametrize("job", [live.stat_deltas_job, live.stat_lags_job])
def test_statistics_are_shuffled_once(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1, plan


def test_lags_sort_polls_once_for_scores_and_once_for_teams(spark, sf001):
    plan = live.stat_lags_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 2, plan
