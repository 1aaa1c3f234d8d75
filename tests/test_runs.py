"""Scheduled runs write what the analyses compute, once, also when repeated."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from pitchside.plans import form, runs, sequences
from pitchside.sources.sinks import read_latest
from pitchside.sources.tables import read_table
from tests.conftest import data_root


def _bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def store():
    return tempfile.mkdtemp(prefix="pitchside-store-", dir="/tmp")


def test_fit_and_score_run_stores_models_and_value_bets(spark, base, store):
    paths = runs.fit_and_score_run(spark, base, store)
    panel = form.research_panel_from_tables(spark, base)
    assert _bag(spark.read.parquet(paths["research_panel"])) == _bag(panel)
    for name in ("result_by_form", "form_matchup_model", "result_by_form_gap"):
        fitted = getattr(form, f"{name}_job")(spark, base)
        assert _bag(spark.read.parquet(paths[name]), fitted.columns) == _bag(fitted)
    bets = spark.read.parquet(paths["value_bets"])
    assert _bag(bets) == _bag(form.double_chance_value_job(spark, base), bets.columns)
    again = runs.fit_and_score_run(spark, base, store)
    assert again["value_bets"] != paths["value_bets"]
    assert _bag(read_latest(spark, f"{store}/value_bets")) == _bag(bets)


def test_first_goal_model_run_scores_against_stored_model(spark, base, store):
    paths = runs.first_goal_model_run(spark, base, store)
    model = sequences.over15_model_job(spark, base)
    assert _bag(spark.read.parquet(paths["over15_model"]), model.columns) == _bag(model)
    signals = sequences.over15_signals_job(spark, base)
    assert _bag(spark.read.parquet(paths["over15_signals"]), signals.columns) == _bag(signals)


def test_venue_coordinates_run_keeps_unfound_venues_pending(spark, base, store):
    from pyspark.sql import functions as F
    from pitchside.operators.fixtures import current_fixtures
    from pitchside.plans import venues
    current = current_fixtures(read_table(spark, base, "fixtures"))
    addresses = venues.venue_addresses(current)
    # A made-up gazetteer for this test: about half of the venues (by a hash of
    # the id) are known by their 'name, city' address, at coordinates derived
    # from the id.
    known = addresses.where(F.xxhash64("fixture_venue_id") % 2 == 0)
    gazetteer = known.select(F.col("addr_name_city").alias("addr"),
                             (F.col("fixture_venue_id") % 90).cast("double").alias("latitude"),
                             (F.col("fixture_venue_id") % 180).cast("double").alias("longitude"))
    path = runs.venue_coordinates_run(spark, base, store, gazetteer)["venue_coordinates"]
    runs.venue_coordinates_run(spark, base, store, gazetteer)
    stored = spark.read.parquet(path)
    assert stored.count() == stored.dropDuplicates(venues.VENUE_KEYS).count() > 0
    assert _bag(stored, venues.VENUE_KEYS) == _bag(
        addresses.join(gazetteer.withColumnRenamed("addr", "addr_name_city"), "addr_name_city",
                       "left_semi"), venues.VENUE_KEYS)
    pending = venues.pending_venues(current, stored)
    assert pending.join(stored, "fixture_venue_id", "left_semi").count() == 0
    assert pending.count() > 0


def test_landed_load_run_loads_only_new_responses(spark, base, store):
    from pyspark.sql import functions as F
    from pitchside.sources import ingest
    raw = read_table(spark, base, "feed_responses")
    part = tempfile.mkdtemp(prefix="pitchside-landed-", dir="/tmp")
    read_table(spark, base, "league_seasons").write.parquet(f"{part}/league_seasons.parquet")
    # The newest responses land first, older ones later.
    newest = F.pmod("response_id", F.lit(3)) > 0
    raw.where(newest).write.parquet(f"{part}/feed_responses.parquet")
    runs.landed_load_run(spark, part, store)
    raw.where(~newest).write.mode("append").parquet(f"{part}/feed_responses.parquet")
    paths = runs.landed_load_run(spark, part, store)
    want = ingest.ingest_events(raw)
    assert _bag(spark.read.parquet(paths["events_log"]), want.columns) == _bag(want)
    files = spark.read.parquet(paths["items"]).inputFiles()
    runs.landed_load_run(spark, part, store)
    assert spark.read.parquet(paths["items"]).inputFiles() == files


def _in_parts(spark, base, cuts, *tables):
    """Folders with the polls of ``tables`` between ``cuts`` only, and all of the other tables that the runs read."""
    from pyspark.sql import functions as F
    for low, high in zip(cuts, cuts[1:]):
        part = tempfile.mkdtemp(prefix="pitchside-part-", dir="/tmp")
        for name in tables:
            polls = read_table(spark, base, name)
            polls.where((F.col("polled_at") > F.lit(low)) & (F.col("polled_at") <= F.lit(high))).write.parquet(f"{part}/{name}.parquet")
        for name in ("match_odds", "league_seasons"):
            os.symlink(f"{base}/{name}.parquet", f"{part}/{name}.parquet")
        yield part, low


def test_statistics_run_continues_from_the_latest_polls(spark, base, store):
    import datetime as dt
    from pitchside.plans import live
    # The cuts lie within matches; each run sees new polls only.
    cuts = [dt.datetime(2000, 1, 1), dt.datetime(2025, 5, 31, 16, 1), dt.datetime(2025, 5, 31, 17, 0), dt.datetime(2100, 1, 1)]
    for part, _ in _in_parts(spark, base, cuts, "stat_snapshots", "score_snapshots"):
        for _ in range(2):
            path = runs.statistics_run(spark, part, store)["stat_deltas"]
    want = live.stat_deltas_job(spark, base)
    assert _bag(spark.read.parquet(path), want.columns) == _bag(want)


def test_statistics_run_keeps_a_match_in_one_partition(spark, base, store):
    from pyspark.sql import functions as F
    from pitchside.plans import live
    for _ in range(2):
        path = runs.statistics_run(spark, base, store)["stat_deltas"]
    deltas, want = spark.read.parquet(path), live.stat_deltas_job(spark, base)
    assert _bag(deltas, want.columns) == _bag(want)
    assert deltas.groupBy("fixture_id").agg(F.count_distinct("match_date").alias("n")).where("n <> 1").isEmpty()
    model = runs.goal_pressure_run(spark, base, store)["goal_pressure_model"]
    assert _bag(spark.read.parquet(model)) == _bag(live.goal_pressure_model_job(spark, base))


def test_previews_backtest_review_and_followers_runs_store_the_queries(spark, base, store):
    from pitchside.plans import audits, followers, previews
    paths = (runs.previews_run(spark, base, store) | runs.backtest_run(spark, base, store)
             | runs.score_review_run(spark, base, store) | runs.followers_run(spark, base, store))
    stored = {name: spark.read.parquet(path) for name, path in paths.items()}
    for name, job in (("home_away_form", previews.home_away_form_job), ("followers", followers.follower_churn_job),
                      ("halftime_over15_board", previews.halftime_over15_board_job),
                      ("double_chance_backtest", previews.double_chance_backtest_job)):
        assert _bag(stored[name]) == _bag(job(spark, base)), name
    rows = [r for r in stored["double_chance_backtest"].collect() if r.prob_diff is not None]
    errors = stored["backtest_errors"].first()
    assert errors.n == len(rows) > 0
    assert abs(errors.model_error - sum((r.calc_ratio_1x - r.hit_1x) ** 2 for r in rows) / len(rows)) < 1e-9
    want = [r for r in audits.reconcile_final_scores_job(spark, base).collect()
            if r.corrected or r.events_differ or r.live_differs]
    assert 0 < len(want) == stored["score_review"].count()


def test_goal_chance_run_beats_the_constant_rate_and_looks_at_no_later_match(spark, store):
    from pyspark.sql import functions as F
    from pitchside.plans import chances
    base = os.path.join(data_root(), "sf0.1")
    paths = runs.goal_chance_run(spark, base, store)
    losses = spark.read.parquet(paths["next_goal_losses"]).first()
    assert losses.n > 100 and losses.model_loss < losses.constant_loss
    got = chances.next_goal_chance_job(spark, base)
    assert got.count() == got.select("fixture_id", "polled_at").distinct().count() > losses.n
    assert got.where("chance is null or chance <= 0 or chance >= 1").isEmpty()
    before, since = chances.goal_polls_from_tables(spark, base)
    assert before.agg(F.max("fixture_date")).first()[0] < since.agg(F.min("fixture_date")).first()[0]
