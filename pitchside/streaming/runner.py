"""Stream sources, event time and running a query to the end of its input."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.codes import EVENT_TS
from pitchside.sources.sinks import append_new_rows
from pitchside.sources.tables import table_path

__all__ = ["EVENT_TS", "append_once_writer", "table_stream", "utc_instant", "with_event_time", "run_available_now"]


def table_stream(spark: SparkSession, folder: str, name: str | None = None,
                 max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """A file stream of Parquet files in ``folder``; with ``name``, of the table
    ``<name>.parquet`` in it, which may be a file or a folder of files."""
    path = table_path(folder, name) if name else folder
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream cannot start at a file, but at a pattern that only the file matches.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if name else path)


def utc_instant(wall_clock: Column) -> Column:
    """A zone-less UTC wall-clock time as the instant it names (microseconds kept)."""
    return F.make_timestamp(F.year(wall_clock), F.month(wall_clock), F.dayofmonth(wall_clock),
                            F.hour(wall_clock), F.minute(wall_clock),
                            F.extract(F.lit("SECOND"), wall_clock), F.lit("UTC"))


def with_event_time(df: DataFrame, time_col: str = "polled_at", delay: str | None = None) -> DataFrame:
    """Add the event-time column (the zone-less poll time read as a UTC instant)
    and, with ``delay``, a watermark allowing that much lateness.

    The instant is built from the time's fields in UTC, so it is exact whatever
    the session zone, also across daylight-saving switches.
    """
    out = df.withColumn(EVENT_TS, utc_instant(F.col(time_col)))
    return out.withWatermark(EVENT_TS, delay) if delay else out


def append_once_writer(spark: SparkSession, path: str, keys: list[str], since: str | None = None, rows=None):
    """A ``foreachBatch`` function that appends each key once, whenever and however often it arrives.

    The stored log says which keys are known, so no watermark or state forgets
    or drops any. ``rows`` may turn a batch into the rows to store; ``since`` is
    as in ``append_new_rows``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = rows(batch) if rows else batch
        append_new_rows(spark, new.dropDuplicates(keys), path, keys, since=since)
    return write


def run_available_now(df: DataFrame, sink_path: str | None, checkpoint: str,
                      output_mode: str = "append", foreach_batch=None,
                      partition_by: list[str] | None = None) -> int:
    """Process everything available now, then stop; a restart with the same
    checkpoint resumes where it stopped (the file sink commits exactly once).

    Returns the number of rows that came too late for the watermark and were
    dropped; a warning reports them too.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True)
    if foreach_batch is not None:
        query = writer.foreachBatch(foreach_batch).start()
    else:
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        query = writer.format("parquet").start(sink_path)
    # The query remembers only its latest batches, so they are read as it runs.
    dropped: dict[int, int] = {}
    finished = False
    while not finished:
        finished = query.awaitTermination(5)
        for progress in query.recentProgress:
            late = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
            dropped[progress.batchId] = max(late, dropped.get(progress.batchId, 0))
    total = sum(dropped.values())
    if total:
        logging.getLogger(__name__).warning("%d rows came after the watermark and were dropped", total)
    return total
