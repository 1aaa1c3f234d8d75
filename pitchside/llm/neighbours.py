"""Nearest vectors by inner product, found through multi-index hashing.

Vectors become binary codes: the signs of their coordinates after a rotation
that is learned so that signs lose little. A code is split into substrings of
eight bits, and each has an index of the rows by its value. If two codes differ
in at most r bits, some substring differs in at most r / substrings bits, so
probing each index for nearby values finds every code within r. Those within r
are then ranked by their inner products on the original vectors.

The radius r is learned too: the distance within which a bounded sample's true
neighbours lie. Clustered vectors give a small radius and few candidates.
Vectors without structure give a large one: the result stays right, but the
probes then reach most rows. Queries that lie so far from all else that they
find fewer than ``k`` rows within r are searched again among all rows.

All queries meet all rows, in blocks: a task indexes one block of rows and
searches it for one block of queries, and returns no more than the nearest
``k`` for each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.sources.tables import read_table

NEAREST = 20
#: Vectors to learn the rotation and the radius from.
SAMPLE = 10_000
#: Share of the sample's true neighbours that the radius has to take in.
REACH = 0.98
LONGEST_CODE = 64
ROW_BLOCK, QUERY_BLOCK = 8_192, 4_096

_BITS_SET = np.bitwise_count(np.arange(256, dtype=np.uint8))


@dataclass
class Codes:
    centre: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's code, eight bits to a column."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def fit_codes(vectors: np.ndarray, rows: int, k: int = NEAREST) -> Codes:
    """Rotation and radius from a sample (sample x dimensions) of ``rows`` vectors."""
    centre = vectors.mean(axis=0)
    moved = vectors - centre
    main = np.linalg.eigh(moved.T @ moved)[1][:, ::-1][:, :LONGEST_CODE]
    moved = moved @ main
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(main.shape[1],) * 2))[0]
    for _ in range(30):  # alternately the nearest signs to the turned vectors, and the nearest turn to the signs
        left, _, right = np.linalg.svd(moved.T @ np.where(moved @ turn > 0, 1.0, -1.0))
        turn = left @ right
    codes = Codes(centre, main @ turn)
    signs = codes.of(vectors)
    step = max(1, len(vectors) // 500)
    near = max(1, round(k * len(vectors) / max(1, rows)))  # as deep in the sample as k in all rows
    distances = []
    for i in range(0, len(vectors), step):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        best = np.argsort(-scores)[:min(near, len(vectors) - 1)]
        distances += _BITS_SET[signs[best] ^ signs[i]].sum(axis=1).tolist()
    codes.radius = int(np.ceil(np.quantile(distances, REACH))) if distances else 8 * signs.shape[1]
    return codes


def within_radius(index: list[list[np.ndarray]], codes: np.ndarray, query: np.ndarray, radius: int) -> np.ndarray:
    """Rows whose code differs from ``query`` in at most ``radius`` bits.

    The first substrings are probed for one bit more than the rest, as many as
    it takes for the sum over all to come to the radius.
    """
    if radius >= 8 * len(query):
        return np.arange(len(codes))
    bits, more = divmod(radius, len(query))
    found = np.zeros(len(codes), bool)
    for i, value in enumerate(query):
        reach = bits if i <= more else bits - 1
        for near in np.flatnonzero(_BITS_SET[np.arange(256, dtype=np.uint8) ^ value] <= reach):
            found[index[i][near]] = True
    rows = np.flatnonzero(found)
    return rows[_BITS_SET[codes[rows] ^ query].sum(axis=1) <= radius]


def search_block(frame: pd.DataFrame, codes: Codes, radius: int, k: int) -> pd.DataFrame:
    """The nearest ``k`` rows of a block within ``radius`` for each query in ``frame``, ties to the smaller id."""
    frame = frame.sort_values("vec_id", ignore_index=True)
    asked = frame.is_query.to_numpy()
    vectors = np.stack(frame.vector)
    ids, rows = frame.vec_id[~asked].to_numpy(), vectors[~asked]
    found = []
    if len(ids) and asked.any():
        signs = codes.of(rows)
        index = [[np.flatnonzero(column == value) for value in range(256)] for column in signs.T]
        for query_id, query, sign in zip(frame.vec_id[asked], vectors[asked], codes.of(vectors[asked])):
            near = within_radius(index, signs, sign, radius)
            near = near[ids[near] != query_id]
            if len(near) > k:
                scores = rows[near] @ query
                least = np.partition(scores, -k)[-k]
                near = near[scores >= least - 1e-9 * abs(least)]  # ties are settled on exact scores
            scores = (rows[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vector: str) -> Column:
    """Whether an array holds numbers only, all finite and not all zero."""
    return (F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
            & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False)))


def search(held: DataFrame, queries: DataFrame, n_rows: int, n_queries: int, codes: Codes, radius: int,
           k: int) -> DataFrame:
    """query_id, vec_id and score: the nearest ``k`` rows of every block of ``held`` within ``radius`` of each query."""
    row_blocks, query_blocks = -(-n_rows // ROW_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1
    place = lambda blocks, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = held.select("vec_id", "vector", F.lit(False).alias("is_query"), place(row_blocks, "row").alias("row_block"),
                       every(query_blocks).alias("query_block"))
    asked = queries.select("vec_id", "vector", F.lit(True).alias("is_query"), every(row_blocks).alias("row_block"),
                           place(query_blocks, "query").alias("query_block"))
    return rows.unionByName(asked).groupBy("row_block", "query_block").applyInPandas(
        lambda frame: search_block(frame, codes, radius, k), "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, is_query: Column, k: int = NEAREST, sample: int = SAMPLE) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` rows with the largest inner product for each query row.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries, which
    are rows like all others but never find themselves. Null and zero vectors
    and those with null or non-finite components take no part. Shorter vectors
    count as if filled up with zeros. Rows that repeat an id are one row, the
    one with the smallest vector. Other columns are ignored.
    """
    held = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
            .where(usable("vector") & F.col("vec_id").isNotNull()))
    held = held.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    size = held.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries"),
                    F.max(F.size("vector")).alias("width")).first()
    width = size["width"] or 1
    held = held.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    share = int(min(1.0, sample / max(1, size["rows"])) * (1 << 32))
    drawn = held.where(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 32)) < share).toPandas()
    codes = fit_codes(np.stack(drawn.sort_values("vec_id").vector), size["rows"], k) if len(drawn) else None
    if codes is None:
        codes = Codes(np.zeros(width), np.eye(width)[:, :LONGEST_CODE], 8 * LONGEST_CODE)
    queries = held.where("is_query").select("vec_id", "vector")
    found = search(held, queries, size["rows"], size["queries"], codes, codes.radius, k).checkpoint()
    served = found.groupBy("query_id").count().where(F.col("count") >= min(k, size["rows"] - 1))
    short = queries.join(served.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti").checkpoint()
    if n_short := short.count():
        again = search(held, short, size["rows"], n_short, codes, 8 * LONGEST_CODE, k)
        found = found.join(served.select("query_id"), "query_id", "left_semi").unionByName(again)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth id, among all vectors."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
