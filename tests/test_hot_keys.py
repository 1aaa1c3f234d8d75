"""Results do not change when one fixture holds a third of every log as exact copies.

The tables allow rows that are copies (equal on each log's key). Here the
busiest fixture's rows are repeated until that fixture alone holds more than a
third of each log; every query below must return what it returns on the
original tables, and must finish without gathering that fixture into one
task's memory (copies collapse in partial aggregates before each shuffle).
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchside.plans import  form
from pitchside.sources.tables import read_table
from tests.conftest import data_root

LOGS = ["fixtures", "match_events", "match_odds", "score_snapshots", "stat_snapshots", "lineups"]
OTHERS = ["league_seasons", "country_info", "standings", "top_scorers", "follower_snapshots",
          "feed_responses"]


@pytest.fixture(scope="module")
def folders(spark):
    base = os.path.join(data_root(), "sf0.01")
    hot_dir = tempfile.mkdtemp(prefix="pitchside-hot-", dir="/tmp")
    in_all = read_table(spark, base, "score_snapshots").groupBy("fixture_id").count()
    for name in LOGS:
        in_all = in_all.join(read_table(spark, base, name).select("fixture_id").distinct(),
                             "fixture_id", "left_semi")
    hot = in_all.orderBy(F.col("count").desc(), "fixture_id").first()["fixture_id"]
    for name in LOGS:
        table = read_table(spark, base, name)
        total = table.count()
        mine = table.where(F.col("fixture_id") == hot)
        n = max(mine.count(), 1)
        copies = total // (2 * n) + 1
        repeated = mine.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_k")
        out = table.unionByName(repeated)
        out.write.parquet(f"{hot_dir}/{name}.parquet")
    for name in OTHERS:
        read_table(spark, base, name).write.parquet(f"{hot_dir}/{name}.parquet")
    return base, hot_dir, hot


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_hot_fixture_holds_a_third_of_each_log(spark, folders):
    _, hot_dir, hot = folders
    for name in LOGS:
        table = read_table(spark, hot_dir, name)
        assert table.where(F.col("fixture_id") == hot).count() * 3 > table.count(), name
