"""Streaming loads: store a fixture's incidents, prices and squads once, keep the newest live poll,
append live score snapshots and refresh the live set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.fixtures import first_load_events
from pitchside.operators.keyed import rows_at_global_latest
from pitchside.operators.odds import bookmaker_fallback, bookmaker_rank
from pitchside.sources.buckets import append_first_loads, stored_beside, with_bucket, write_buckets
from pitchside.sources.ingest import (LIVE_SCORE_COLUMNS, ingest_fixtures, ingest_lineups, live_scores,
                                      live_set)
from pitchside.sources.sinks import read_latest, write_version

EVENT_COLUMNS = ["fixture_id", "event_seq", "time_elapsed", "time_extra", "team_id", "player_id",
                 "type", "detail", "polled_at"]


def first_loads_writer(spark: SparkSession, path: str):
    """A ``foreachBatch`` function that logs a fixture's incidents unless an earlier load of it is stored.

    Loads may arrive in any order, so an earlier one can still follow a later
    one: ``stored_first_loads`` reads the earliest of each fixture. Only the log's
    partitions with fixtures of the batch are read.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        append_first_loads(spark, first_load_events(batch.select(*EVENT_COLUMNS)), path, ["polled_at"],
                           ["fixture_id", "event_seq", "polled_at"])
    return write


def stored_first_loads(spark: SparkSession, path: str) -> DataFrame:
    """The incidents of each fixture's earliest load in the log at ``path``."""
    return first_load_events(spark.read.parquet(path)).select(*EVENT_COLUMNS)


def first_prices_writer(spark: SparkSession, path: str):
    """A ``foreachBatch`` function that logs a fixture's first quote unless an earlier one is stored.

    Of quotes loaded at the same instant, the bookmaker asked first wins. Quotes
    may arrive in any order: ``stored_first_prices`` reads the first of each fixture.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        first = bookmaker_fallback(batch)
        append_first_loads(spark, first.withColumn("choice", bookmaker_rank()), path, ["polled_at", "choice"],
                           ["fixture_id", "polled_at", "choice"])
    return write


def stored_first_prices(spark: SparkSession, path: str) -> DataFrame:
    """The first quote of each fixture in the log at ``path``."""
    return bookmaker_fallback(spark.read.parquet(path))


SQUAD_COLUMNS = ["fixture_id", "team_id", "player_id", "player_number", "player_pos", "type", "polled_at"]
COACH_COLUMNS = ["fixture_id", "team_id", "team_name", "coach_id", "coach_name", "formation"]


def first_squads_writer(spark: SparkSession, squads_path: str, coaches_path: str):
    """A ``foreachBatch`` function that logs a fixture's squads and coaches from its first usable response.

    Responses without players, and bad ones, are no load. A response later than
    a stored one of the same fixture is dropped; an earlier one that comes late
    is logged too, and ``stored_first_squads`` reads the earliest. Each batch
    has its own folder, which a retry of the batch replaces.
    """
    answer = F.struct("polled_at", "response_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = ingest_lineups(batch.dropDuplicates(["response_id"]), keep=["response_id"]).where(
            F.col("fixture_id").isNotNull())
        first = with_bucket(rows.groupBy("fixture_id").agg(F.min(answer).alias("first")))
        stored = stored_beside(spark, squads_path, first)
        if stored is not None:
            known = stored.where(F.col("batch_id") != batch_id).groupBy("fixture_id").agg(F.min(answer).alias("known"))
            first = first.join(known, "fixture_id", "left").where(
                F.col("known").isNull() | (F.col("first") < F.col("known"))).drop("known")
        new = with_bucket(rows.join(first.select("fixture_id", "first.*"), ["fixture_id", "polled_at", "response_id"], "left_semi")).persist()
        try:
            write_buckets(new.select(*SQUAD_COLUMNS, "response_id", "bucket"), f"{squads_path}/batch_id={batch_id}", "overwrite")
            new.select(*COACH_COLUMNS, "polled_at", "response_id").distinct().write.mode("overwrite").parquet(
                f"{coaches_path}/batch_id={batch_id}")
        finally:
            new.unpersist()
    return write


def stored_first_squads(spark: SparkSession, path: str) -> DataFrame:
    """The rows of each fixture's earliest response in a squads or coaches log."""
    log = spark.read.parquet(path)
    key = ["polled_at", "response_id", "batch_id"]
    first = log.groupBy("fixture_id").agg(F.min(F.struct(*key)).alias("first")).select("fixture_id", "first.*")
    return log.join(first, ["fixture_id", *key], "left_semi")


LIVE_STATE_COLUMNS = ["fixture_id", "league_id", "polled_at", "status_short", "status_elapsed",
                      "goals_home", "goals_away"]


def live_state_writer(spark: SparkSession, root: str):
    """A ``foreachBatch`` function keeping only the newest poll in a versioned table.

    A batch replaces the stored poll only when its newest poll is newer; a poll
    split across batches is merged. An older batch changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*LIVE_STATE_COLUMNS).dropDuplicates(["fixture_id", "polled_at"])
        newest = rows_at_global_latest(rows, "polled_at")
        batch_max = newest.agg(F.max("polled_at")).first()[0]
        if batch_max is None:
            return
        stored = read_latest(spark, root)
        stored_max = stored.agg(F.max("polled_at")).first()[0] if stored is not None else None
        if stored_max is not None and batch_max < stored_max:
            return
        if stored_max is not None and batch_max == stored_max:
            newest = stored.unionByName(newest).dropDuplicates(["fixture_id"])
        write_version(newest.dropDuplicates(["fixture_id"]), root)
    return write


def live_scores_writer(spark: SparkSession, league_seasons: DataFrame, log_root: str, live_root: str):
    """A ``foreachBatch`` function: score rows of landed fixtures responses, and the live set.

    Rows of live, covered fixtures are appended, each fixture and poll once,
    however late it comes: other batches' stored keys say what is known.
    Each batch lands in its own ``batch_id=<n>`` folder written with overwrite,
    so a batch retried after a failure replaces its own earlier attempt and is
    stored once. The live set (fixtures of the newest poll) is replaced only
    by a batch whose newest poll is at least as new as the stored one.
    """
    def refresh_live_set(rows: DataFrame) -> None:
        newest = live_set(rows.select("fixture_id", "league_id", "polled_at"))
        batch_max = rows.agg(F.max("polled_at")).first()[0]
        if batch_max is None:
            return
        stored = read_latest(spark, live_root)
        stored_max = stored.agg(F.max("polled_at")).first()[0] if stored is not None else None
        if stored_max is not None and batch_max < stored_max:
            return
        if stored_max is not None and batch_max == stored_max:
            newest = stored.select("fixture_id", "league_id").unionByName(newest).distinct()
        write_version(newest.withColumn("polled_at", F.lit(batch_max)), live_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = with_bucket(live_scores(ingest_fixtures(batch), league_seasons).select(*LIVE_SCORE_COLUMNS)).persist()
        stored = stored_beside(spark, log_root, rows)
        new = rows if stored is None else rows.join(
            stored.where(F.col("batch_id") != batch_id).select("fixture_id", "polled_at"),
            ["fixture_id", "polled_at"], "left_anti")
        try:
            write_buckets(new.select(*LIVE_SCORE_COLUMNS, "bucket"), f"{log_root}/batch_id={batch_id}", "overwrite")
            refresh_live_set(rows)
        finally:
            rows.unpersist()
    return write
