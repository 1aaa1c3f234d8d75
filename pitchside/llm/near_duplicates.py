"""Near-duplicate documents: MinHash bands, exact confirmation, connected components.

1. Every text becomes its set of distinct word shingles and, from it, a
   signature of minima under many universal hash functions. Texts with equal
   sets form one class, of which only the smallest id goes on.
2. The signature is cut into bands. Classes that agree on a band meet in a
   bucket, and each is tied to the bucket's smallest id if their signatures
   agree well enough. Where that leaves a bucket in several parts, the parts'
   signatures are compared with each other, in blocks, and tied likewise. The
   tied classes form clusters.
3. Full shingle sets are compared within a cluster, in blocks. First each block
   meets the cluster's first one, which connects nearly all that belongs
   together at a cost that grows with the rows alone. Then only classes that
   share a band with one they are still apart from meet, as pairs of blocks. A
   task returns at most one link for each of its rows, never all pairs.
4. Components of the confirmed links give the groups.

Two texts at the threshold share some band but with a chance of less than one
in 100,000 (at 80 percent; far less above). Sharing one, they are tied to the
same text or compared with each other, whatever else is in the bucket. So
clusters keep linked texts together, though they may hold texts that step 3
then tells apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pitchside.llm.components import connected_components
from pitchside.llm.stored import stored
from pitchside.llm.words import scrambled, shingle_set, word_hashes
from pitchside.operators.dims import bounded_broadcast
from pitchside.sources.tables import read_table

BANDS, ROWS = 30, 5
#: Share of equal minima from which two classes of a bucket are tied.
CLUSTER_LIKENESS = 0.5
#: Signatures in a block, where those of a bucket are compared with each other.
SIGNATURE_BLOCK = 2_000
#: Classes in a block, and their shingles (8 bytes each), on average; a task compares two blocks.
BLOCK = 500
BLOCK_SHINGLES = 2_000_000

_FACTORS = scrambled(np.arange(1, BANDS * ROWS + 1))[:, None] | np.uint64(1)
_OFFSETS = scrambled(np.arange(1001, BANDS * ROWS + 1001))[:, None]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each hash function (a * x + b, upper half)."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[i:i + 2048] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each row and band; equal keys mean equal minima in the same band."""
    keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(signatures), axis=0)
    for i in range(ROWS):
        keys = scrambled(keys) + signatures.reshape(-1, BANDS, ROWS)[:, :, i]
    return scrambled(keys).view(np.int64)


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, set_hash, signature and bands of each text; the last three null without words."""
    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame.text:
                shingles = shingle_set(word_hashes(text), shingle_words)
                rows.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                             minima(shingles)) if len(shingles) else (0, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_hash", "minima"], dtype=object)
            found = out.minima.notna()
            keys = band_keys(np.stack(out.minima[found])) if found.any() else []
            out["signature"] = [None if x is None else x.tobytes() for x in out.minima]
            out["bands"] = pd.Series(list(keys), index=out.index[found], dtype=object)
            out["bands"] = out.bands.where(found, None)
            yield out.drop(columns="minima").assign(doc_id=frame.doc_id.to_numpy())[
                ["doc_id", "n_shingles", "set_hash", "signature", "bands"]]

    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, set_hash binary, signature binary, bands array<long>")


def signature_likeness(first: str, second: str, unit: str) -> Column:
    """Share of equal places (numbers of type ``unit``); for minima an estimate of the sets' similarity."""
    @F.pandas_udf(DoubleType())
    def share(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([np.mean(np.frombuffer(x, unit) == np.frombuffer(y, unit)) for x, y in zip(a, b)], dtype=float)

    return share(first, second)


def ties_between_blocks(frame: pd.DataFrame, least: float, unit: str) -> pd.DataFrame:
    """Ties that join the alike rows of each bucket in ``frame``: each row's id with the smallest id it reaches.

    Rows of a bucket's left block are compared with all its rows.
    """
    frame = frame.sort_values(["band", "left", "right", "doc_id"], ignore_index=True)
    ids, is_left = frame.doc_id.to_numpy(), (frame.block == frame.left).to_numpy()
    # A byte of each minimum will do: it can only make texts look more alike.
    signatures = np.frombuffer(b"".join(frame.signature), unit).astype(np.uint8).reshape(len(frame), -1)
    keys = frame[["band", "left", "right"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    label = np.arange(len(frame))
    for start, end in zip(starts, [*starts[1:], len(frame)]):
        own, rows = label[start:end], signatures[start:end]
        for row in np.flatnonzero(is_left[start:end]):
            alike = np.count_nonzero(rows == rows[row], axis=1) >= least * rows.shape[1]
            met = np.unique(own[alike])
            if len(met) > 1:
                own[np.isin(own, met)] = met[0]
    moved = label != np.arange(len(frame))
    return pd.DataFrame({"node": ids[moved], "component": ids[label[moved]]}).drop_duplicates()


def ties_between_parts(buckets: DataFrame, signed: DataFrame, groups: DataFrame, least: float,
                       unit: str) -> DataFrame | None:
    """node and component: ties between alike classes of a bucket that are in different ``groups``; None if no bucket has any.

    The largest part of a bucket is joined already, so its rows meet only those
    of other parts. Blocks of the largest part come first, and each row goes to
    the pairs of blocks that its own is part of.
    """
    placed = (buckets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("doc_id", "band", F.coalesce("component", "doc_id").alias("part")))
    sizes = (placed.groupBy("band", "part").agg(F.count("*").alias("n")).groupBy("band")
             .agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("n")).where("n > main.n"))
    blocks = lambda n: F.ceil(n / SIGNATURE_BLOCK).cast("int")
    sizes = sizes.select("band", F.col("main.part").alias("main"), blocks(F.col("main.n")).alias("main_blocks"),
                         blocks(F.col("n") - F.col("main.n")).alias("other_blocks"))
    place = lambda n: F.pmod(F.xxhash64("doc_id"), n).cast("int")
    in_main = F.col("part") == F.col("main")
    dealt = stored(placed.join(sizes, "band").select(
        "doc_id", "band", F.when(in_main, place(F.col("main_blocks"))).otherwise(
            F.col("main_blocks") + place(F.col("other_blocks"))).alias("block"),
        F.explode(F.sequence(F.when(in_main, F.col("main_blocks")).otherwise(0),
                             F.col("main_blocks") + F.col("other_blocks") - 1)).alias("other")).select(
        "doc_id", "band", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")),
        "parts")
    rows = dealt.count()
    if not rows:
        return None
    # Small buckets share a task's frame.
    frames = -(-rows // SIGNATURE_BLOCK)
    return (dealt.join(signed, "doc_id").groupBy(F.pmod(F.xxhash64("band", "left", "right"), F.lit(frames)))
            .applyInPandas(lambda frame: ties_between_blocks(frame, least, unit), "node long, component long"))


def clusters(classes: DataFrame, least: float = CLUSTER_LIKENESS, unit: str = "uint32") -> DataFrame:
    """doc_id and cluster of the ``classes`` (doc_id, bands, signature) that may be linked with another one.

    Classes are tied if they share a band and at least the share ``least`` of
    their signatures' places, which are numbers of type ``unit``.
    """
    buckets = classes.select("doc_id", F.explode("bands").alias("band"))
    first = (buckets.groupBy("band").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    buckets = stored(buckets.join(first, "band"), "buckets")
    ties = buckets.where("doc_id > first_id").select("doc_id", "first_id").distinct()
    signed = classes.select("doc_id", "signature")
    ties = (ties.join(signed, "doc_id")
            .join(signed.select(F.col("doc_id").alias("first_id"), F.col("signature").alias("first_signature")),
                  "first_id")
            .where(signature_likeness("signature", "first_signature", unit) >= least))
    groups = connected_components(ties, "doc_id", "first_id")
    more = ties_between_parts(buckets, signed, groups, least, unit)
    if more is not None:
        groups = connected_components(groups.union(more), "node", "component")
    return groups.withColumnsRenamed({"node": "doc_id", "component": "cluster"})


def links_between_blocks(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join what is linked among the rows: each row's id with the smallest id it reaches.

    Rows of the first block are compared with all rows: one look-up in a table
    of shingles counts what a row shares with every other.
    """
    frame = frame.sort_values("doc_id", ignore_index=True)
    sets = [np.frombuffer(x, np.uint64) for x in frame.shingles]
    sizes = np.array([len(x) for x in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    universe, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(universe), np.int32)
    label = np.arange(len(frame))
    for row in np.flatnonzero(frame.block == frame.left):
        own = codes[starts[row]:starts[row] + sizes[row]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        met = np.unique(label[100 * shared >= percent * (sizes[row] + sizes - shared)])
        if len(met) > 1:
            label[np.isin(label, met)] = met[0]
    ids = frame.doc_id.to_numpy()
    moved = label != np.arange(len(frame))
    return pd.DataFrame({"doc_id": ids[moved], "other_id": ids[label[moved]]})


def in_blocks(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``members`` (doc_id, cluster) with the number of blocks that their cluster takes, more the longer its texts are."""
    blocks = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    sized = members.join(classes.select("doc_id", "n_shingles"), "doc_id")
    return members.join(sized.groupBy("cluster").agg(F.ceil(blocks).cast("int").alias("blocks")), "cluster").checkpoint()


def confirmed_links(docs: DataFrame, members: DataFrame, shingle_words: int, percent: int, every_pair: bool) -> DataFrame:
    """doc_id and other_id: links that connect whatever the full sets connect between compared blocks.

    Blocks of a cluster are compared with its first one, or with ``every_pair`` all with each other.
    """
    @F.pandas_udf("binary")
    def full_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(word_hashes(text), shingle_words).tobytes() for text in texts], dtype=object)

    held = (docs.select("doc_id", "text").join(bounded_broadcast(members, 1_000_000), "doc_id")
            .select("doc_id", "cluster", "blocks", full_set("text").alias("shingles"),
                    F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block")))
    # A row goes to each compared pair of blocks that its own block is part of.
    last = F.when(F.lit(every_pair) | (F.col("block") == 0), F.col("blocks") - 1).otherwise(0)
    dealt = (held.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
             .select("doc_id", "cluster", "shingles", "block", F.least("block", "other").alias("left"),
                     F.greatest("block", "other").alias("right")))
    return dealt.groupBy("cluster", "left", "right").applyInPandas(
        lambda frame: links_between_blocks(frame, percent), "doc_id long, other_id long")


def still_apart(members: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``members`` that share a band with another one of their cluster but not, so far, its group."""
    placed = (members.select("doc_id", "cluster").join(classes.select("doc_id", "bands"), "doc_id")
              .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("doc_id", "cluster", F.coalesce("component", "doc_id").alias("component"),
                      F.explode("bands").alias("band")))
    mixed = (placed.groupBy("cluster", "band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high"))
    return placed.join(mixed, ["cluster", "band"], "left_semi").select("doc_id", "cluster").distinct()


def linked_groups(docs: DataFrame, classes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """node and component of every class that is linked with another one."""
    members = in_blocks(clusters(classes), classes)
    groups = connected_components(confirmed_links(docs, members, shingle_words, percent, False), "doc_id", "other_id")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return groups
    apart = in_blocks(still_apart(large, classes, groups), classes)
    if apart.isEmpty():
        return groups
    more = confirmed_links(docs, apart, shingle_words, percent, True)
    return connected_components(groups.union(more), "node", "component")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    Texts are linked if 100 times their shared shingles are at least ``percent``
    times all their shingles; ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks the row that bears it. Null texts and texts
    without words are linked with nothing. Rows that repeat an id count as one
    document, and rows with a null id are always kept. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    drawn = sketches(docs, shingle_words).checkpoint()
    first = drawn.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("class_id"))
    classes = (drawn.select("doc_id", "n_shingles", "signature", "bands")
               .join(first.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi"))
    groups = linked_groups(docs, classes, shingle_words, percent)
    named = (first.join(groups, first.class_id == groups.node, "left")
             .select("set_hash", F.coalesce("component", "class_id").alias("group_id")))
    return (drawn.select("doc_id", "n_shingles", "set_hash").join(named, "set_hash", "left")
            .select("doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))))


def near_duplicate_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=3, percent=85)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    Rows with a null id stay. Of rows that repeat the kept id, those equal in
    every column become one; rows that share an id but differ all stay.
    """
    groups = near_duplicate_groups(docs).checkpoint()
    dropped = bounded_broadcast(groups.where(~F.col("kept")).select("doc_id").distinct(), 1_000_000)
    repeated = bounded_broadcast(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), 1_000_000)
    left = docs.join(dropped, "doc_id", "left_anti")
    return (left.join(repeated, "doc_id", "left_anti")
            .unionByName(left.join(repeated, "doc_id", "left_semi").distinct()))
