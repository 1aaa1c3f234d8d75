"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are read as letters in lower case with one space between words, and
every run of one to three characters in them counts. Spark counts n-grams per
language over a bounded sample; the log-probability matrix (languages x
buckets) is broadcast, and texts are scored in batches in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.samples import bounded_sample, held_out
from pitchside.llm.words import scrambled
from pitchside.sources.tables import read_table

BUCKETS = 1 << 15
LONGEST = 3
#: Labelled documents to learn from.
SAMPLE = 20_000
#: Languages a model may have; the matrix is broadcast and must stay small.
MAX_LANGUAGES = 500
#: Characters scored at a time.
CHUNK = 1 << 17
UNKNOWN = "und"

_FACTOR = np.uint32(2654435761)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def letters(text: str | None) -> np.ndarray:
    """Code points of the text's letters in lower case, words set off by single spaces; empty without letters."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate([[np.uint32(32)], codes, [np.uint32(32)]])
    keep = np.ones(len(codes), bool)
    np.logical_or(codes[1:] != 32, codes[:-1] != 32, out=keep[1:])
    codes = codes[keep]
    return codes if len(codes) > 1 else codes[:0]


def gram_buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of each length, for all places in ``codes`` where one starts."""
    hashed = np.zeros(len(codes), np.uint32)
    for size in range(1, LONGEST + 1):
        if len(codes) < size:
            return
        hashed = (hashed[:len(codes) - size + 1] + codes[size - 1:]) * _FACTOR
        hashed = hashed ^ (hashed >> np.uint32(15))
        yield hashed & np.uint32(BUCKETS - 1)


def gram_counts(rows: DataFrame) -> DataFrame:
    """lang, bucket and n: n-grams of the texts of each language."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for text, lang in zip(frame.text, frame.lang):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in gram_buckets(letters(text)):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    return (rows.select("text", "lang").mapInPandas(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def fit(rows: DataFrame, max_rows: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages, and for each the log probability of every bucket, from rows (doc_id, text, lang).

    Rows without a language or text are left out. Documents of all languages
    count as equally likely beforehand, however many there are of each.
    """
    rows = rows.where("lang is not null and text is not null")
    langs = sorted(r.lang for r in rows.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(langs) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    counts = np.full((len(langs), BUCKETS), 0.5)
    found = gram_counts(bounded_sample(rows, max_rows)).toPandas()
    place = {lang: i for i, lang in enumerate(langs)}
    np.add.at(counts, (found.lang.map(place).to_numpy(int), found.bucket.to_numpy(int)), found.n.to_numpy(float))
    learned = [i for i, lang in enumerate(langs) if counts[i].sum() > 0.5 * BUCKETS]
    counts = counts[learned]
    return [langs[i] for i in learned], np.log(counts / counts.sum(axis=1, keepdims=True))


def log_likelihoods(texts: list[np.ndarray], matrix: np.ndarray) -> np.ndarray:
    """Sum of the log probabilities of each text's n-grams under each language (texts x languages)."""
    sums = np.zeros((len(texts), len(matrix)))
    for row, codes in enumerate(texts):
        for start in range(0, len(codes), CHUNK):
            # The next chunk's first characters complete the n-grams that start here.
            for size, buckets in enumerate(gram_buckets(codes[start:start + CHUNK + LONGEST - 1]), 1):
                seen = buckets[:min(CHUNK, len(codes) - start - size + 1)]
                for lang in range(len(matrix)):
                    sums[row, lang] += matrix[lang].take(seen).sum()
    return sums


def identify(docs: DataFrame, langs: list[str], matrix: np.ndarray) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, lang_pred and score, the probability of that language.

    Texts that are null or hold no letter give ``und`` with score 0, and so does
    every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast((langs, matrix))

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, table = shared.value
        for frame in frames:
            pred, score = [], []
            for text in frame.text:
                codes = letters(text)
                if not len(codes) or not names:
                    pred.append(UNKNOWN)
                    score.append(0.0)
                    continue
                sums = log_likelihoods([codes], table)[0]
                best = int(sums.argmax())
                pred.append(names[best])
                score.append(float(1 / np.exp(sums - sums[best]).sum()))
            yield pd.DataFrame({"doc_id": frame.doc_id, "lang_pred": pred, "score": score})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    langs, matrix = fit(docs.where(~held_out(3, 1)))
    return (identify(docs, langs, matrix).withColumn("held_out", held_out(3, 1))
            .select("doc_id", "held_out", "lang_pred", "score"))
