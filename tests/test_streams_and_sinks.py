"""Streams equal batch across restarts and repeats; sinks never lose or duplicate.

Rows built inside a test (polls, prices, leagues, exported seasons) are made up
for the tests; the rest comes from the stored test tables.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pitchside.operators.odds import bookmaker_fallback
from pitchside.plans import form
from pitchside.sources.sinks import read_latest
from pitchside.sources.tables import read_table
from pitchside.streaming.loads import live_state_writer
from pitchside.streaming.runner import run_available_now
from tests.builders import ODDS_SCHEMA, SCORE_SCHEMA, odds, score, ts
from tests.conftest import data_root


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="pitchside-test-", dir="/tmp")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _split_by_fixture(table, root: str, parts: int = 4) -> None:
    """One file for each part, all times mixed, and one more that repeats the first."""
    for i in [*range(parts), 0]:
        rows = table.where(F.pmod(F.hash("fixture_id"), F.lit(parts)) == i)
        rows.coalesce(1).write.mode("append").parquet(root)


def _one_file_at_a_time(spark, schema, root: str):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(root)


def test_live_state_keeps_newest_poll(spark):
    root = _scratch()
    write = live_state_writer(spark, f"{root}/state")
    cols = ["fixture_id", "league_id", "polled_at", "status_short", "status_elapsed",
            "goals_home", "goals_away"]
    newer = spark.createDataFrame([score(1, ts(0, 20), 1, 0), score(2, ts(0, 20), 0, 0)],
                                  SCORE_SCHEMA).select(*cols)
    older = spark.createDataFrame([score(3, ts(0, 10), 0, 0)], SCORE_SCHEMA).select(*cols)
    write(newer, 0)
    write(older, 1)
    state = read_latest(spark, f"{root}/state")
    assert sorted(r.fixture_id for r in state.collect()) == [1, 2]
    write(spark.createDataFrame([score(2, ts(0, 22), 0, 1)], SCORE_SCHEMA).select(*cols), 2)
    assert [r.fixture_id for r in read_latest(spark, f"{root}/state").collect()] == [2]


def test_team_stats_stream_restart_equals_batch(spark):
    from pitchside.sources.ingest import ingest_team_stats
    from pitchside.streaming.stats import stream_team_stats
    base = os.path.join(data_root(), "sf0.01")
    raw = read_table(spark, base, "feed_responses")
    cut = F.lit(dt.datetime(2025, 1, 1))
    root = _scratch()
    raw.where(F.col("polled_at") < cut).write.parquet(f"{root}/src/a")

    def run():
        stream = spark.readStream.schema(raw.schema).option("recursiveFileLookup", "true") \
            .parquet(f"{root}/src")
        run_available_now(stream_team_stats(stream), f"{root}/stats", f"{root}/ckpt")

    run()
    first = spark.read.parquet(f"{root}/stats").count()
    raw.where(F.col("polled_at") >= cut).write.parquet(f"{root}/src/b")
    run()
    run()
    want = ingest_team_stats(raw)
    got = spark.read.parquet(f"{root}/stats").select(*want.columns)
    assert 0 < first < want.count()
    assert _rows(got) == _rows(want)


def test_publish_on_change_equals_plain_reading(spark):
    import pyarrow.parquet as pq
    from pitchside.streaming.jobs import publish_on_change_stream_job
    base = os.path.join(data_root(), "sf0.01")
    polls = pq.read_table(os.path.join(base, "score_snapshots.parquet")).to_pandas()
    want = []
    for fixture_id, rows in polls.sort_values("polled_at", kind="stable").groupby("fixture_id"):
        last = None
        for r in rows.drop_duplicates("polled_at").itertuples():
            if any(v is None for v in (r.home_team, r.away_team)) or r.goals_home != r.goals_home \
                    or r.goals_away != r.goals_away:
                continue
            text = f"{r.home_team} {int(r.goals_home)} - {int(r.goals_away)} {r.away_team}"
            if text != last:
                want.append((fixture_id, r.polled_at.to_pydatetime(), text))
            last = text
    got = [(r.fixture_id, r.polled_at, r.text)
           for r in publish_on_change_stream_job(spark, base).collect()]
    assert want
    assert sorted(got, key=str) == sorted(want, key=str)


def test_append_new_rows_bounded_by_batch_time(spark):
    from pitchside.sources.sinks import append_new_rows
    path = f"{_scratch()}/log"
    schema = "fixture_id long, polled_at timestamp_ntz, goals int"
    # Made-up log rows: fixture 1 polled at minutes 0 and 2, then a batch that
    # repeats minute 2 and adds minute 4.
    append_new_rows(spark, spark.createDataFrame([(1, ts(0, 0), 0), (1, ts(0, 2), 1)], schema),
                    path, ["fixture_id", "polled_at"], since="polled_at")
    batch = spark.createDataFrame([(1, ts(0, 2), 1), (1, ts(0, 4), 1)], schema)
    append_new_rows(spark, batch, path, ["fixture_id", "polled_at"], since="polled_at")
    append_new_rows(spark, batch, path, ["fixture_id", "polled_at"], since="polled_at")
    assert _rows(spark.read.parquet(path)) == _rows(spark.createDataFrame(
        [(1, ts(0, 0), 0), (1, ts(0, 2), 1), (1, ts(0, 4), 1)], schema))
    with pytest.raises(ValueError):
        append_new_rows(spark, batch, path, ["fixture_id"], since="polled_at")


def test_load_events_once_stream_in_any_order_keeps_first_loads(spark):
    from pitchside.operators.fixtures import first_load_events
    from pitchside.streaming.loads import EVENT_COLUMNS, first_loads_writer, stored_first_loads
    base = os.path.join(data_root(), "sf0.01")
    events = read_table(spark, base, "match_events")
    root = _scratch()
    cut = F.lit(dt.datetime(2025, 1, 1))
    # Later loads come first, so reloads of a fixture precede its first load.
    _split_by_fixture(events.where(F.col("polled_at") >= cut), f"{root}/src")
    _split_by_fixture(events.where(F.col("polled_at") < cut), f"{root}/src")
    for _ in range(2):
        run_available_now(_one_file_at_a_time(spark, events.schema, f"{root}/src"), None, f"{root}/ckpt",
                          foreach_batch=first_loads_writer(spark, f"{root}/out"))
    want = first_load_events(events).select(*EVENT_COLUMNS)
    assert want.count() > 0
    assert _rows(stored_first_loads(spark, f"{root}/out")) == _rows(want)


def test_load_lineups_once_stream_in_any_order_keeps_first_usable_response(spark):
    from pitchside.sources.ingest import ingest_coaches, ingest_lineups
    from pitchside.streaming.loads import COACH_COLUMNS, SQUAD_COLUMNS, first_squads_writer, stored_first_squads
    raw = read_table(spark, os.path.join(data_root(), "sf0.01"), "lineup_responses")
    root = _scratch()
    # The newest answers come first, and one part comes twice.
    for month in (5, 4, 3, 2, 1, 3):
        part = raw.where(F.month("polled_at") == month) if month > 1 else raw.where(~F.month("polled_at").isin(2, 3, 4, 5))
        part.where(F.pmod("response_id", F.lit(2)) == 1).coalesce(1).write.mode("append").parquet(f"{root}/src")
        part.where(F.pmod("response_id", F.lit(2)) == 0).coalesce(1).write.mode("append").parquet(f"{root}/src")
    for _ in range(2):
        run_available_now(_one_file_at_a_time(spark, raw.schema, f"{root}/src"), None, f"{root}/ckpt",
                          foreach_batch=first_squads_writer(spark, f"{root}/squads", f"{root}/coaches"))
    rows = ingest_lineups(raw, keep=["response_id"]).toPandas()
    firsts = rows.sort_values(["polled_at", "response_id"]).groupby("fixture_id").response_id.first()
    assert rows.groupby("fixture_id").response_id.nunique().max() > 1
    want = ingest_lineups(raw, keep=["response_id"]).where(F.col("response_id").isin([int(i) for i in firsts]))
    assert _rows(stored_first_squads(spark, f"{root}/squads").select(*SQUAD_COLUMNS)) == _rows(want.select(*SQUAD_COLUMNS))
    coaches = stored_first_squads(spark, f"{root}/coaches").select(*COACH_COLUMNS)
    assert _rows(coaches) == _rows(ingest_coaches(want).select(*COACH_COLUMNS))


def test_each_response_is_parsed_once(spark):
    from pitchside.sources import ingest
    raw = read_table(spark, os.path.join(data_root(), "sf0.01"), "feed_responses")
    for load in (ingest.ingest_fixtures, ingest.ingest_events, ingest.ingest_odds_markets, ingest.ingest_match_odds,
                 ingest.ingest_team_stats, ingest.ingest_lineups, ingest.ingest_standings, ingest.ingest_top_scorers,
                 ingest.ingest_leagues, ingest.ingest_live_odds):
        plan = load(raw)._jdf.queryExecution().optimizedPlan().toString()
        # Once for the envelope, once for the item.
        assert plan.count("from_json(") == 2, load.__name__


def test_stat_deltas_stream_restart_equals_batch(spark):
    from pitchside.plans import live
    from pitchside.streaming.stats import stream_stat_deltas
    base = os.path.join(data_root(), "sf0.01")
    stats = read_table(spark, base, "stat_snapshots")
    scores = read_table(spark, base, "score_snapshots")
    cut = F.lit(dt.datetime(2025, 1, 1))
    root = _scratch()
    newest = scores.agg(F.max("polled_at")).first()[0]
    for name, table in (("stats", stats), ("scores", scores)):
        table.where(F.col("polled_at") < cut).coalesce(1).write.parquet(f"{root}/{name}/a")

    def run():
        def stream(name, table):
            return (spark.readStream.schema(table.schema).option("recursiveFileLookup", "true")
                    .option("maxFilesPerTrigger", "1").parquet(f"{root}/{name}"))
        out = stream_stat_deltas(stream("stats", stats), stream("scores", scores),
                                 delay="10 minutes")
        run_available_now(out, f"{root}/out", f"{root}/ckpt")

    run()
    for name, table in (("stats", stats), ("scores", scores)):
        table.where(F.col("polled_at") >= cut).coalesce(1).write.parquet(f"{root}/{name}/b")
        # A made-up poll two days after the last one: it only moves the watermark on.
        (table.limit(1).withColumn("fixture_id", F.lit(-1).cast("long"))
         .withColumn("polled_at", F.lit(newest + dt.timedelta(days=2)))
         .coalesce(1).write.parquet(f"{root}/{name}/c"))
    run()
    run()
    cols = ["fixture_id", "team_id", "polled_at"] + [f"d_{c}" for c in live.DELTA_COUNTERS]
    want = live.stat_deltas_job(spark, base).select(*cols)
    got = spark.read.parquet(f"{root}/out").where(~F.col("late")).select(*cols)
    assert want.count() > 0
    assert _rows(got) == _rows(want)


def test_fixtures_share_the_state_of_the_deltas_stream(spark):
    from pitchside.plans.live import DELTA_COUNTERS
    from pitchside.streaming.stats import DELTA_GROUPS, stream_stat_deltas
    root = _scratch()
    # Made-up polls for this test.
    polls = spark.range(2_000).select(F.col("id").alias("fixture_id"), F.lit(ts(0, 1)).cast("timestamp_ntz").alias("polled_at"))
    tables = {"stats": polls.withColumns({"team_id": F.lit(7).cast("long")} | {c: F.lit(1) for c in ["minute", *DELTA_COUNTERS]}),
              "scores": polls.withColumn("status_short", F.lit("1H"))}
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}")
    out = stream_stat_deltas(*[spark.readStream.schema(t.schema).parquet(f"{root}/{name}") for name, t in tables.items()])
    query = (out.writeStream.option("checkpointLocation", f"{root}/ckpt").trigger(availableNow=True)
             .format("parquet").start(f"{root}/out"))
    query.awaitTermination()
    states = max(op.numRowsTotal for p in query.recentProgress for op in p.stateOperators)
    assert 0 < states <= DELTA_GROUPS


def test_late_polls_are_counted(spark):
    from pitchside.streaming.stats import stream_stat_deltas
    base = os.path.join(data_root(), "sf0.01")
    root = _scratch()
    tables = {name: read_table(spark, base, name) for name in ("stat_snapshots", "score_snapshots")}
    poll = tables["stat_snapshots"].orderBy("polled_at").select("fixture_id", "polled_at").first()
    same = (F.col("fixture_id") == poll.fixture_id) & (F.col("polled_at") == F.lit(poll.polled_at))
    newest = tables["score_snapshots"].agg(F.max("polled_at")).first()[0]

    def run() -> int:
        streams = [spark.readStream.schema(t.schema).option("recursiveFileLookup", "true").parquet(f"{root}/{name}")
                   for name, t in tables.items()]
        return run_available_now(stream_stat_deltas(*streams), f"{root}/out", f"{root}/ckpt")

    for name, table in tables.items():
        table.where(F.col("polled_at") == F.lit(newest)).write.parquet(f"{root}/{name}/newest")
    assert run() == 0
    for name, table in tables.items():
        table.where(same).dropDuplicates(["fixture_id", "polled_at"]).write.parquet(f"{root}/{name}/late")
    assert run() == 2


def test_load_odds_once_stream_in_any_order_keeps_first_prices(spark):
    from pitchside.streaming.loads import first_prices_writer, stored_first_prices
    quotes = read_table(spark, os.path.join(data_root(), "sf0.01"), "match_odds")
    root = _scratch()
    cut = F.lit(dt.datetime(2025, 1, 1))
    _split_by_fixture(quotes.where(F.col("polled_at") >= cut), f"{root}/src")
    _split_by_fixture(quotes.where(F.col("polled_at") < cut), f"{root}/src")
    for _ in range(2):
        run_available_now(_one_file_at_a_time(spark, quotes.schema, f"{root}/src"), None, f"{root}/ckpt",
                          foreach_batch=first_prices_writer(spark, f"{root}/out"))
    want = bookmaker_fallback(quotes)
    assert want.count() > 0
    assert _rows(stored_first_prices(spark, f"{root}/out")) == _rows(want)


def test_a_load_reads_only_the_partitions_of_its_fixtures(spark):
    from pitchside.sources.buckets import stored_beside, with_bucket
    from pitchside.streaming.loads import first_prices_writer
    path = f"{_scratch()}/log"
    write = first_prices_writer(spark, path)
    # Made-up quotes for this test.
    quotes = spark.createDataFrame([odds(i, 1.5, 4, 7) for i in range(2_000)], ODDS_SCHEMA)
    write(quotes, 0)
    one = with_bucket(quotes.where("fixture_id = 7"))
    beside = stored_beside(spark, path, one)
    assert beside.where("fixture_id = 7").count() == 1 and beside.count() < 40
    assert "PartitionFilters: [isnotnull(bucket" in beside._jdf.queryExecution().executedPlan().toString()
    write(quotes.where("fixture_id = 7"), 1)
    assert spark.read.parquet(path).count() == 2_000


def test_a_load_adds_one_file_to_each_bucket(spark):
    from collections import Counter
    from pathlib import Path
    from pitchside.streaming.loads import first_prices_writer
    root = _scratch()
    # Made-up quotes for this test.
    spark.createDataFrame([odds(i, 1.5, 4, 7) for i in range(2_000)], ODDS_SCHEMA).write.parquet(f"{root}/src")
    run_available_now(spark.readStream.schema(ODDS_SCHEMA).parquet(f"{root}/src"), None, f"{root}/ckpt",
                      foreach_batch=first_prices_writer(spark, f"{root}/log"))
    files = Counter(file.parent.name for file in Path(f"{root}/log").glob("bucket=*/*.parquet"))
    assert len(files) > 200 and set(files.values()) == {1}


def test_a_batch_of_squads_adds_one_file_to_each_bucket(spark):
    from collections import Counter
    from pathlib import Path
    from pitchside.streaming.loads import first_squads_writer
    root = _scratch()
    raw = read_table(spark, os.path.join(data_root(), "sf0.01"), "lineup_responses")
    raw.write.parquet(f"{root}/src")
    run_available_now(spark.readStream.schema(raw.schema).parquet(f"{root}/src"), None, f"{root}/ckpt",
                      foreach_batch=first_squads_writer(spark, f"{root}/squads", f"{root}/coaches"))
    files = Counter(file.parent.name for file in Path(f"{root}/squads").glob("batch_id=0/bucket=*/*.parquet"))
    fixtures = spark.read.parquet(f"{root}/squads").select("fixture_id").distinct().count()
    assert fixtures > len(files) > 0 and set(files.values()) == {1}
