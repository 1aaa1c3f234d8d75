"""Document quality: a factorisation machine over words, structure and metadata.

A text's features are its hashed words, statistics of its structure and, as
metadata, its length class. The machine adds a weight for each feature and,
for each pair of features, the product of two short vectors. The sum over
pairs is half of (sum of vectors) squared less the sum of squares, so a text is
scored in time linear in its features.

The machine is fitted on a bounded sample of labelled documents: Spark turns
their texts into features, and a stochastic gradient descent on the driver
fits the weights. All documents are then scored in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.samples import bounded_sample, held_out
from pitchside.llm.words import word_hashes
from pitchside.sources.tables import read_table

WORD_BUCKETS = 1 << 16
RANK = 8
#: Labelled documents to learn from.
SAMPLE = 8_000
#: Score from which a document counts as good.
THRESHOLD = 0.7

STRUCTURE = ("upper-case letters", "digits", "line ends", "full stops and commas", "other punctuation",
             "bytes beyond ASCII", "word length", "distinct words", "the commonest word")
LENGTH_CLASSES = 32
_SIZE = WORD_BUCKETS + len(STRUCTURE) + LENGTH_CLASSES

_KIND = np.full(256, 6)  # of each byte: its place in STRUCTURE, 6 for the rest
_KIND[33:127] = 4
_KIND[[ord(c) for c in ".,"]] = 3
_KIND[48:58] = 1
_KIND[65:91] = 0
_KIND[97:123] = 6
_KIND[10] = 2
_KIND[128:] = 5


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features; a null text counts as empty."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    words, counts = np.unique(word_hashes(text) & np.uint64(WORD_BUCKETS - 1), return_counts=True)
    total = max(1, counts.sum())
    shares = np.bincount(_KIND[data], minlength=7)[:6] / max(1, len(data))
    structure = np.concatenate([np.sqrt(shares), [
        min(len(data) / total / 20, 2), len(words) / total, counts.max(initial=0) / total]])
    values = np.sqrt(counts)
    places = np.concatenate([words.astype(np.int32), np.arange(WORD_BUCKETS, WORD_BUCKETS + len(STRUCTURE)),
                             [_SIZE - LENGTH_CLASSES + min(len(data).bit_length(), LENGTH_CLASSES - 1)]])
    return places.astype(np.int32), np.concatenate([
        values / max(1, np.sqrt(total)), structure, [0.5]]).astype(np.float32)


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        """Probability that a text is good."""
        parts = self.vectors[places] * values[:, None]
        pairs = 0.5 * (np.square(parts.sum(axis=0)).sum() - np.square(parts).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[places] @ values + pairs, -30, 30))))


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], passes: int = 8,
                rate: float = 0.1, decay: float = 1e-4) -> Machine:
    """Fits by stochastic gradient descent with a step size for each weight (AdaGrad).

    Without rows every text scores 0.5; with one label only, scores lean to it.
    """
    rng = np.random.default_rng(11)
    machine = Machine(0.0, np.zeros(_SIZE, np.float32), rng.normal(0, 0.01, (_SIZE, RANK)).astype(np.float32))
    weight_steps, vector_steps, bias_steps = np.full(_SIZE, 1e-2), np.full((_SIZE, RANK), 1e-2), 1e-2
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            places, values = rows[i]
            error = machine.score(places, values) - labels[i]
            vectors = machine.vectors[places]
            parts = vectors * values[:, None]
            by_weight = error * values + decay * machine.weights[places]
            by_vector = error * values[:, None] * (parts.sum(axis=0) - parts) + decay * vectors
            bias_steps += error * error
            weight_steps[places] += by_weight ** 2
            vector_steps[places] += by_vector ** 2
            machine.bias -= rate * error / bias_steps ** 0.5
            machine.weights[places] -= rate * by_weight / np.sqrt(weight_steps[places])
            machine.vectors[places] -= rate * by_vector / np.sqrt(vector_steps[places])
    return machine


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE) -> Machine:
    """Learns from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1."""
    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [features(text) for text in frame.text]
            yield pd.DataFrame({"doc_id": frame.doc_id, "quality": frame.quality,
                                "places": [x.tobytes() for x, _ in found], "values": [x.tobytes() for _, x in found]})

    chosen = bounded_sample(labels.where("quality in (0, 1)").select("doc_id", "quality"), max_rows)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(extract, "doc_id long, quality int, places binary, values binary")
            .toPandas().sort_values(["doc_id", "quality"]))
    return fit_machine([(np.frombuffer(x, np.int32), np.frombuffer(y, np.float32))
                        for x, y in zip(rows["places"], rows["values"])], rows["quality"].tolist())


def quality_score(spark: SparkSession, machine: Machine) -> Column:
    """The quality of the column ``text`` from 0 to 1, higher for better texts; null texts count as empty."""
    shared = spark.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(*features(text)) for text in texts], dtype=float)

    return score("text")


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    machine = fit(docs, read_table(spark, base_dir, "labels").where(~held_out(4, 2)))
    return docs.select("doc_id", held_out(4, 2).alias("held_out"), quality_score(spark, machine).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_poor_documents(docs: DataFrame, known: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scored below the threshold by a machine fitted on ``known`` and ``labels``."""
    return docs.where(quality_score(docs.sparkSession, fit(known, labels)) >= THRESHOLD)
