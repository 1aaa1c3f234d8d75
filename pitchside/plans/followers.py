"""Follower churn between two daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.sources.tables import read_table

DEFAULT_PREV_DATE = "2025-05-30"
DEFAULT_CUR_DATE = "2025-05-31"


def follower_churn(snapshots: DataFrame, prev_date: str = DEFAULT_PREV_DATE,
                   cur_date: str = DEFAULT_CUR_DATE) -> DataFrame:
    """Label accounts New, Lost or Current between the two snapshot dates.

    Attributes come from the current slice (the previous one for Lost). The
    follow date is ``cur_date`` for New; otherwise the first day of the user's
    latest unbroken run of daily snapshots that reaches ``prev_date``.
    """
    prev_d, cur_d = F.lit(prev_date).cast("date"), F.lit(cur_date).cast("date")
    snaps = snapshots.dropDuplicates(["snapshot_date", "user_id"])
    cur = snaps.where(F.col("snapshot_date") == cur_d).select(
        "user_id", F.col("screen_name").alias("c_name"), F.col("lang").alias("c_lang"),
        F.lit(True).alias("in_cur"))
    prev = snaps.where(F.col("snapshot_date") == prev_d).select(
        "user_id", F.col("screen_name").alias("p_name"), F.col("lang").alias("p_lang"),
        F.lit(True).alias("in_prev"))
    # Gaps and islands: within a user, consecutive days share date - row_number.
    hist = snaps.where(F.col("snapshot_date") <= prev_d).select("user_id", "snapshot_date")
    w = Window.partitionBy("user_id").orderBy("snapshot_date")
    hist = hist.withColumn("_island", F.date_sub(F.col("snapshot_date"),
                                                 F.row_number().over(w).cast("int")))
    runs = hist.groupBy("user_id", "_island").agg(F.min("snapshot_date").alias("run_start"),
                                                  F.max("snapshot_date").alias("run_end"))
    run = runs.where(F.col("run_end") == prev_d).select("user_id", "run_start")
    both = cur.join(prev, "user_id", "full").join(run, "user_id", "left")
    status = (F.when(F.col("in_prev").isNull(), "New")
              .when(F.col("in_cur").isNull(), "Lost").otherwise("Current"))
    lost = F.col("in_cur").isNull()
    return both.select(
        "user_id", status.alias("status"),
        F.when(lost, F.col("p_name")).otherwise(F.col("c_name")).alias("screen_name"),
        F.when(lost, F.col("p_lang")).otherwise(F.col("c_lang")).alias("lang"),
        F.when(F.col("in_prev").isNull(), cur_d).otherwise(F.col("run_start")).alias("follow_date"))


def follower_churn_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Followers labelled New, Lost or Current between the two latest snapshots."""
    return follower_churn(read_table(spark, base_dir, "follower_snapshots"))


FOLLOWER_CHURN_SQL = """
WITH s AS (SELECT DISTINCT ON (snapshot_date, user_id) * FROM follower_snapshots),
c AS (SELECT * FROM s WHERE snapshot_date = DATE '2025-05-31'),
p AS (SELECT * FROM s WHERE snapshot_date = DATE '2025-05-30'),
h AS (SELECT user_id, snapshot_date,
             snapshot_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date)
                                  AS INTEGER) AS isl
      FROM s WHERE snapshot_date <= DATE '2025-05-30'),
r AS (SELECT user_id, min(snapshot_date) AS run_start FROM h GROUP BY user_id, isl
      HAVING max(snapshot_date) = DATE '2025-05-30')
SELECT coalesce(c.user_id, p.user_id) AS user_id,
       CASE WHEN p.user_id IS NULL THEN 'New' WHEN c.user_id IS NULL THEN 'Lost' ELSE 'Current' END
         AS status,
       CASE WHEN c.user_id IS NULL THEN p.screen_name ELSE c.screen_name END AS screen_name,
       CASE WHEN c.user_id IS NULL THEN p.lang ELSE c.lang END AS lang,
       CASE WHEN p.user_id IS NULL THEN DATE '2025-05-31' ELSE r.run_start END AS follow_date
FROM c FULL JOIN p USING (user_id) LEFT JOIN r ON r.user_id = coalesce(c.user_id, p.user_id)
"""
