"""How five quality filters interact: what each removes, alone and behind the others, in every order.

The filters look at a text by itself, but for one: it fails a text that a document
with a smaller id has too, anywhere in the table. So a document's outcome can
change when a later file brings an earlier copy. The documents are streamed, file after file, in
available-now micro-batches. Per text the state keeps the smallest id so far and
what its document counted as. When a smaller id arrives, that is taken back from the
part's counters and counted anew as a copy.

A document counts by its mask, the set of filters that it fails. The counters of
masks are all that is needed for every order of the filters.

State and counter changes are tables with a folder for each micro-batch. A batch
that is repeated after a failure replaces its folder, so nothing counts twice.
"""

from __future__ import annotations

import math
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.stored import stored
from pitchside.session import scratch_path
from pitchside.sources.sinks import read_if_exists
from pitchside.sources.tables import read_table
from pitchside.streaming.runner import run_available_now, table_stream

#: Filters by name; a mask has bit 0 for the first.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
#: Micro-batches that the files are dealt over.
BATCHES = 4

_CELL = ["part", "mask", "quality", "toxic"]


def failed_filters(text: Column) -> Column:
    """The mask of the filters that ``text`` fails by itself; a null text counts as empty.

    A: under 100 words. B: fewer than 80% of the words are distinct. C: more than
    10% of the characters are A-Z. D: it holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = (F.size(words) < 100, 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
             100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text), text.rlike("[#$%&*|]"))
    return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def _moved(cells: Column, sign: int) -> Column:
    """Changes that count ``cells`` as firsts of their text (``sign`` 1) or as copies again (-1)."""
    change = lambda copy, n: F.transform(cells, lambda x: F.struct(
        x.part.alias("part"), (x.mask + copy).alias("mask"), x.quality.alias("quality"), x.toxic.alias("toxic"),
        (n * x.n).alias("n")))
    return F.concat(change(0, sign), change(COPY, -sign))


def count_masks(documents: DataFrame, labels: DataFrame, root: str) -> DataFrame:
    """part, mask, quality, toxic and n, the documents that count so, of a stream of ``documents`` (doc_id, text, lang).

    ``labels`` (doc_id, quality, toxic) may lack documents; of repeated labels the
    largest counts. A null language is the part with an empty name. Rows that
    repeat an id count each, and are no copies of each other; neither is a row
    without an id a copy, nor does it have any. State is kept under ``root``.
    """
    spark = documents.sparkSession
    labels = stored(labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")), "labels")

    def count(batch: DataFrame, batch_id: int) -> None:
        folder = lambda name: f"{root}/{name}/batch={batch_id}"
        batch.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_filters(F.col("text")).alias("mask"),
                     F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text")
                     ).write.mode("overwrite").parquet(folder("rows"))
        rows = spark.read.parquet(folder("rows")).join(labels, "doc_id", "left")
        # Everything counts as a copy until it turns out to be the first of its text.
        copies = rows.withColumn("mask", F.col("mask") + F.when(F.col("doc_id").isNull(), 0).otherwise(COPY))
        changes = copies.groupBy(*_CELL).agg(F.count("*").alias("n"))

        firsts = (rows.where("doc_id is not null").repartition("text", "doc_id")
                  .groupBy("text", "doc_id", *_CELL).agg(F.count("*").alias("n"))
                  .groupBy("text", "doc_id").agg(F.collect_list(F.struct(*_CELL, "n")).alias("cells"))
                  .select("text", F.lit(True).alias("is_new"), F.struct("doc_id", F.lit(-batch_id).alias("age"), "cells").alias("first")))
        known = read_if_exists(spark, f"{root}/firsts")
        if known is not None:
            firsts = firsts.unionByName(known.where(F.col("batch") < batch_id).select("text", F.lit(False).alias("is_new"), "first"))
        least = lambda is_new: F.min(F.when(F.col("is_new") == is_new, F.col("first")))
        now, before = F.col("now"), F.col("before")
        found = firsts.groupBy("text").agg(least(True).alias("now"), least(False).alias("before")).where(
            now.isNotNull() & (before.isNull() | (now.doc_id <= before.doc_id)))
        # Rows with the id of the first so far join it.
        is_same = F.coalesce(now.doc_id == before.doc_id, F.lit(False))
        (found.select("text", F.when(is_same, now.withField("cells", F.concat(now.cells, before.cells))).otherwise(now).alias("first"),
                      F.when(before.isNull() | is_same, _moved(now.cells, 1)).otherwise(
                          F.concat(_moved(now.cells, 1), _moved(before.cells, -1))).alias("changes"))
         .write.mode("overwrite").parquet(folder("firsts")))
        moved = spark.read.parquet(folder("firsts")).select(F.inline("changes")).groupBy(*_CELL).agg(F.sum("n").alias("n"))
        changes.unionByName(moved).write.mode("overwrite").parquet(folder("changes"))

    run_available_now(documents.select("doc_id", "text", "lang"), None, f"{root}/checkpoint", foreach_batch=count)
    changes = read_if_exists(spark, f"{root}/changes")
    if changes is None:
        return spark.createDataFrame([], "part string, mask int, quality int, toxic int, n long")
    return changes.groupBy(*_CELL).agg(F.sum("n").alias("n"))


def filter_orders(counts: DataFrame) -> DataFrame:
    """For each part, order of the filters and step in it, what the step's filter does there.

    ``counts`` is as ``count_masks`` returns it. Of the documents in the part, ``kept``
    are left after the step, ``removed`` go in it, ``redundant`` ones fail its
    filter but went before, and ``unique_fails`` fail no other filter. ``good_lost``
    and ``toxic_lost`` are those removed with that label. ``shapley`` is what the filter
    removes over all orders. No documents give no rows.
    """
    steps = [("".join(order), i + 1, sum(1 << FILTERS.index(x) for x in order[:i]), 1 << FILTERS.index(order[i]))
             for order in permutations(FILTERS) for i in range(len(FILTERS))]
    cases = sorted({step[2:] for step in steps})
    mask, before, own = F.col("mask"), F.col("before"), F.col("own")
    fails, gone = mask.bitwiseAND(own) != 0, mask.bitwiseAND(before) != 0
    n = lambda which, times=1: F.sum(F.when(which, F.col("n") * times).otherwise(0))
    # In as many orders a filter comes first of those that a document fails.
    share = (F.lit(math.factorial(len(FILTERS))) / F.greatest(F.bit_count(mask), F.lit(1))).cast("long")
    done = (counts.select("*", F.inline(F.array(*[F.struct(F.lit(a).alias("before"), F.lit(b).alias("own")) for a, b in cases])))
            .groupBy("part", "before", "own").agg(
                n(~fails & ~gone).alias("kept"), n(fails & ~gone).alias("removed"), n(fails & gone).alias("redundant"),
                n(mask == own).alias("unique_fails"), n(fails & ~gone & (F.col("quality") == 1)).alias("good_lost"),
                n(fails & ~gone & (F.col("toxic") == 1)).alias("toxic_lost"), n(fails, share).alias("shapley")))
    orders = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, own int")
    return done.join(F.broadcast(orders), ["before", "own"]).select("part", "filter_order", "step", *done.columns[3:])


def filter_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All orders of the five filters over the documents, by language."""
    files = len(read_table(spark, base_dir, "documents").inputFiles())
    stream = table_stream(spark, base_dir, "documents", math.ceil(files / BATCHES))
    return filter_orders(count_masks(stream, read_table(spark, base_dir, "labels"), scratch_path(spark, "filter_audit")))
