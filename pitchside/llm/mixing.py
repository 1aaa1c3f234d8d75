"""Mixing sources to target weights, as DataFrame operations only.

1. Each source's documents are packed end to end and cut into blocks of a fixed
   number of words. (Large sources are packed in several bins side by side.)
2. Every source gets as many slots of the mix as its target asks for. Slots are
   dealt over output shards by a pseudorandom permutation of all slots, so a
   shard's counts of sources are a multinomial draw, given that the shards'
   counts add up to those slots. Left free, they would miss the targets by chance.
3. A source's slots go through its blocks in a pseudorandom order, and through
   all of them before any comes again.
4. Slots and blocks are joined by index.

Permutations are keyed functions of the index, so reruns agree and no task needs
to see all items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators.dims import bounded_broadcast
from pitchside.sources.tables import read_table

WEIGHTS = (3, 1, 2)
#: Words in the mix for each word in the sources.
SHARE = 1.5
#: Times that a source may be gone through.
REPEATS = 2
BLOCK_WORDS = 256
SHARD_SLOTS = 4_096
#: Documents that are packed together, on average.
BIN_DOCS = 5_000

_WORD, _GAP = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]*"
#: Rounds of a permutation. Each can take an index to one other place, so 40 reach all places of any mix.
ROUNDS = 40


def n_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def shuffled(index: Column, size: Column, salt: Column) -> Column:
    """A pseudorandom permutation of the numbers below ``size``, another one for each ``salt``.

    In each round the numbers are paired off by their sum, modulo ``size``, and
    a hash of the larger one says whether a pair changes places.
    """
    size = F.greatest(size, F.lit(1)).cast("long")

    def swap_or_not(at: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(salt, turn) - at, size)
        return F.when(F.xxhash64(salt, turn, F.greatest(at, other)) > 0, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap_or_not)


def source_targets(sizes: DataFrame) -> DataFrame:
    """source_no, source, its docs, source_size and target for each source in ``sizes`` (source, size).

    Sources take their weights in order of name, null last. Targets share
    SHARE times all words by weight. None is above REPEATS times its source,
    and what is cut off there goes to the others by weight.
    """
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
               .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") - 1) % len(WEIGHTS) + 1))
               .withColumn("most", F.col("source_size") * float(REPEATS)))
    # Sources in the order in which a rising level, in words for each unit of weight, fills them up.
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    unfilled = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sources.withColumn("level", left / unfilled)
    final = F.first(F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level")), ignorenulls=True).over(
        by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source_no", "source", "docs", "source_size", F.least(
        "most", F.coalesce(final * F.col("weight"), "most")).alias("target"))


def packed(sizes: DataFrame, sources: DataFrame, block_words: int) -> tuple[DataFrame, DataFrame]:
    """Parts of documents in numbered blocks, and sources with their number of blocks and slots."""
    named = (sizes.where("size > 0 and doc_id is not null")
             .join(bounded_broadcast(sources.select("source_no", F.col("source").alias("name"), F.ceil(F.col("docs") / BIN_DOCS).alias("bins"))),
                   F.col("source").eqNullSafe(F.col("name")))
             .select("doc_id", "size", "source_no", F.pmod(F.xxhash64("doc_id"), "bins").alias("bin")))
    in_order = Window.partitionBy("source_no").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    totals = (named.groupBy("source_no", "bin").agg(F.ceil(F.sum("size") / block_words).alias("bin_blocks"))
              .withColumn("first_block", F.sum("bin_blocks").over(in_order) - F.col("bin_blocks")))
    start = (F.sum("size").over(Window.partitionBy("source_no", "bin").orderBy("doc_id")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    parts = (named.withColumn("start", start).join(totals, ["source_no", "bin"])
             .withColumn("nth", F.explode(F.sequence(
                 F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))))
             .withColumn("first_word", F.greatest(F.lit(0), F.col("nth") * block_words - F.col("start")))
             .withColumn("words", F.least("size", (F.col("nth") + 1) * block_words - F.col("start")) - F.col("first_word"))
             .select("source_no", (F.col("first_block") + F.col("nth")).alias("block"), "doc_id", "first_word", "words"))
    filled = (sources.join(totals.groupBy("source_no").agg(F.sum("bin_blocks").alias("blocks")), "source_no")
              .withColumn("slots", F.least(F.round(F.col("target") * F.col("blocks") / F.col("source_size")),
                                           F.col("blocks") * REPEATS).cast("long")))
    return parts, filled


def drawn_blocks(sources: DataFrame) -> DataFrame:
    """shard, slot, source_no and block for every slot of the mix."""
    ends = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (sources.select("source_no", "blocks", "slots", (F.sum("slots").over(ends) - F.col("slots")).alias("from"))
              .where("slots > 0"))
    total = ranges.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    listed = ranges.agg(F.sort_array(F.collect_list(F.struct("from", "source_no", "blocks")))).scalar()
    place = shuffled(F.col("id"), F.lit(total), F.lit("mix"))
    slots = (sources.sparkSession.range(total).select("id", place.alias("place"), listed.alias("listed"))
             .withColumn("own", F.element_at(F.filter("listed", lambda x: x["from"] <= F.col("place")), -1)))
    # Cut here, or the optimizer would put the first permutation into each round of the second.
    slots = slots.select("id", "place", "own").checkpoint()
    turn = F.col("place") - F.col("own.from")
    blocks = F.col("own.blocks")
    return slots.select(
        F.floor(F.col("id") / SHARD_SLOTS).alias("shard"), (F.col("id") % SHARD_SLOTS).alias("slot"),
        F.col("own.source_no").alias("source_no"),
        shuffled(turn % blocks, blocks, F.struct(F.col("own.source_no"), F.floor(turn / blocks))).alias("block"))


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix of ``docs`` (doc_id, text, source): its parts, the sources, and the documents' sizes.

    Parts are rows of shard, slot, doc_id, first_word and words: which words of
    a document a slot holds. Null texts, texts without words and rows without
    an id have size and stay out of the mix. A null source is a source of its
    own. Rows that repeat an id count once, with the smallest source and size.
    """
    sizes = (docs.select("doc_id", "source", n_words("text").alias("size"))
             .groupBy("doc_id").agg(F.min(F.struct("source", "size")).alias("own"))
             .select("doc_id", "own.source", "own.size").checkpoint())
    sources = source_targets(sizes).checkpoint()
    parts, filled = packed(sizes, sources, block_words)
    slots = drawn_blocks(filled.checkpoint())
    return slots.join(parts, ["source_no", "block"]).drop("source_no", "block"), sources, sizes


def mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    parts, sources, sizes = mix(read_table(spark, base_dir, "documents"))
    taken = parts.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    named = bounded_broadcast(sources.select(F.col("source").alias("name"), "source_size", "target"))
    return (sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, block_words: int = 1_024) -> DataFrame:
    """The mix as documents: one row for each part, with that part of the text and the document's other columns.

    A shard's rows lie together, in the order of its slots. ``n_chars``, where
    there is one, is set to the part's length.
    """
    parts = mix(docs, block_words)[0].groupBy("doc_id").agg(
        F.collect_list(F.struct("first_word", "words", "shard", "slot")).alias("parts"))
    # Columns go by number meanwhile, so that none of theirs is taken for one of the parts'.
    at = {c: f"doc_{i}" for i, c in enumerate(docs.columns)}
    # The explode of one array keeps the words from being split off anew for each part.
    pieces = (docs.toDF(*at.values()).join(parts.withColumnRenamed("doc_id", at["doc_id"]), at["doc_id"])
              .withColumn("all", F.explode(F.array(F.regexp_extract_all(at["text"], F.lit(_WORD + _GAP), F.lit(0)))))
              .select(*at.values(), F.inline(F.transform("parts", lambda part: F.struct(
                  part.shard.alias("shard"), part.slot.alias("slot"), part.first_word.alias("first_word"), F.array_join(
                      F.slice("all", part.first_word.cast("int") + 1, part.words.cast("int")), "").alias("part")))))
              .repartition("shard").sortWithinPartitions("shard", "slot", at["doc_id"], "first_word"))
    new = {"text": F.col("part"), "n_chars": F.char_length("part").cast("long")}
    return pieces.select(*[new.get(c, F.col(at[c])).alias(c) for c in docs.columns])
