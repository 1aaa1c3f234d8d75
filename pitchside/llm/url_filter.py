"""URL filters: which listed rule decides on each url, by a cascade of Bloom filters.

A rule is a host and the start of a path, with a verdict. It fits its host and
all hosts below it where the url's path starts with the rule's; the longest rule
decides. So a url has a few keys, a host with the start of a path each, and the
question is which of them are listed.

A Bloom filter of the listed keys is wrong for some others. All keys of the
corpus are known, though: a second filter holds those that the first is wrong
about, a third the listed keys that the second is wrong about, and so on until
nobody is left. The answer is then exact for every url of the corpus, and urls
are never joined or shuffled. The filters take about two bytes a listed key.
Longer lists than ``MOST_KEYS`` are dealt over several cascades by hash, used one after
the other, so that what a task holds stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.stored import stored
from pitchside.llm.words import scrambled
from pitchside.sources.tables import read_table

#: Whole countries of sites let in or kept out by language, with exceptions: host, start of path, verdict.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Listed keys in one cascade.
MOST_KEYS = 20_000_000


class Bloom:
    """A Bloom filter for ``n`` keys that is wrong about ``share`` of all others; ``level`` makes it independent of others."""

    def __init__(self, n: int, share: float, level: int):
        self.level, self.hashes = level, max(1, round(-math.log2(share)))
        self.bits = 64 * math.ceil(max(1.0, n * self.hashes / math.log(2)) / 64)
        self.words = np.zeros(self.bits // 64, np.uint64)

    def places(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word and bit of each of the hashes of ``keys``, which have two 64-bit hashes a row."""
        for i in range(self.hashes):
            at = scrambled(keys[:, 0] + np.uint64(64 * self.level + i) * (keys[:, 1] | np.uint64(1))) % np.uint64(self.bits)
            yield (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))

    def add(self, keys: np.ndarray) -> None:
        for word, bit in self.places(keys):
            np.bitwise_or.at(self.words, word, bit)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([self.words[word] & bit != 0 for word, bit in self.places(keys)])


def listed(cascade: list[Bloom], keys: np.ndarray) -> np.ndarray:
    """Whether each of ``keys`` is listed: the first filter that does not hold it says so, odd ones for yes."""
    found, left = np.zeros(len(keys), bool), np.arange(len(keys))
    for level, bloom in enumerate(cascade):
        found[left] = level % 2 == 0
        held = bloom.holds(keys[left])
        found[left[~held]] = level % 2 == 1
        left = left[held]
    return found


def _hashes(frame: pd.DataFrame) -> np.ndarray:
    return frame[["a", "b"]].to_numpy(np.int64).view(np.uint64)


def _hashed(keys: DataFrame) -> DataFrame:
    """Distinct keys with two hashes each."""
    return keys.select("key", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))


def _filled(bloom: Bloom, keys: DataFrame) -> Bloom:
    """``bloom`` with all of ``keys``: each task fills its own, and Spark joins their words."""
    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bloom.words[:] = 0
        for frame in frames:
            bloom.add(_hashes(frame))
        word = np.flatnonzero(bloom.words)
        yield pd.DataFrame({"word": word, "bits": bloom.words[word].view(np.int64)})

    words = keys.select("a", "b").mapInPandas(fill, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    found = words.toPandas()
    bloom.words[found.word.to_numpy(np.int64)] = found.bits.to_numpy(np.int64).view(np.uint64)
    return bloom


def _held(keys: DataFrame, bloom: Bloom) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(bloom)

    def hold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[shared.value.holds(_hashes(frame))]

    return keys.mapInPandas(hold, keys.schema)


def build_cascade(keys: DataFrame, universe: DataFrame, size: int) -> list[Bloom]:
    """Filters that tell ``keys`` (key, distinct) from all others of ``universe`` (key), which has about ``size`` rows.

    Only the keys that the first filter is wrong about are gathered, about as many as are listed.
    """
    right = stored(_hashed(keys), "listed")
    n = right.count()
    if not n:
        return []
    cascade = [_filled(Bloom(n, min(0.5, n / max(1, size)), 0), right)]
    wrong = stored(_held(_hashed(universe), cascade[0]).distinct().join(right.select("key"), "key", "left_anti"), "wrong")
    while n := wrong.count():
        cascade.append(_filled(Bloom(n, 0.5, len(cascade)), wrong))
        right, wrong = wrong, stored(_held(right, cascade[-1]), "wrong")
    return cascade


def with_address(pages: DataFrame) -> DataFrame:
    """Adds the host and the path of ``url``; both are empty where it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({"host": F.translate(part(1), letters, letters.lower()), "path": part(2)})


def _labels(host: Column) -> Column:
    return F.split(host, r"\.")


def url_keys(shapes: list[tuple[int, int]]) -> Column:
    """The keys of ``host`` and ``path``, longest first, of the given shapes: parts of the host, characters of the path."""
    labels = _labels(F.col("host"))
    fitting = F.filter(F.array(*[F.struct(F.lit(a).alias("labels"), F.lit(b).alias("chars")) for a, b in shapes]),
                       lambda x: (x.labels <= F.size(labels)) & (x.chars <= F.char_length("path")) & (F.col("host") != ""))
    made = F.transform(fitting, lambda x: F.struct(
        F.array_join(F.slice(labels, -x.labels, x.labels), ".").alias("host"), F.substring("path", F.lit(1), x.chars).alias("path")))
    by_length = F.array_sort(F.transform(made, lambda x: F.struct(
        -F.char_length(F.concat(x.host, x.path)), -F.char_length(x.host), F.concat(x.host, x.path).alias("key"))))
    return F.transform(by_length, lambda x: x.key)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds host, path, rule and verdict to each row of ``pages`` (url, and any others but ``keys``).

    ``rules`` has host, path (empty or starting with ``/``) and verdict, allow or
    block. Urls that no rule fits are not listed, so they are allowed, and their
    rule is null. Repeated rules count once; one that is listed both ways blocks.
    """
    spark = pages.sparkSession
    rules = stored(rules.select(F.size(_labels(F.col("host"))).alias("labels"), F.char_length("path").alias("chars"),
                                F.concat("host", "path").alias("key"), "verdict"), "rules")
    shapes = [tuple(row) for row in rules.select("labels", "chars").distinct().sort("labels", "chars").collect()]
    names, blocks = rules.select("key").distinct(), rules.where("verdict = 'block'").select("key").distinct()
    n = names.count()
    judged = with_address(pages).withColumn("keys", url_keys(shapes) if n else F.array().cast("array<string>"))
    judged = judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    parts = math.ceil(n / MOST_KEYS)
    for i in range(parts):
        here = F.pmod(F.xxhash64(F.lit(2), "key"), F.lit(parts)) == i
        universe = judged.select(F.explode("keys").alias("key")).where(here)
        shared = spark.sparkContext.broadcast((
            build_cascade(names.where(here), universe, pages.count() * len(shapes)),
            build_cascade(blocks.where(here), names.where(here), n)))

        @F.pandas_udf("nth int, blocks boolean")
        def longest(a: pd.Series, b: pd.Series) -> pd.DataFrame:
            rules, blocking = shared.value
            sizes = a.map(len).to_numpy()
            if not sizes.sum():
                return pd.DataFrame({"nth": [None] * len(a), "blocks": None})
            keys = np.stack([np.concatenate(x.array).astype(np.int64) for x in (a, b)], axis=1).view(np.uint64)
            row, start = np.repeat(np.arange(len(a)), sizes), np.cumsum(sizes) - sizes
            hit = np.flatnonzero(listed(rules, keys))
            row, first = np.unique(row[hit], return_index=True)
            out = pd.DataFrame({"nth": hit[first] - start[row], "blocks": listed(blocking, keys[hit[first]])}, index=row)
            return out.reindex(range(len(a))).astype({"nth": "Int32", "blocks": "boolean"})

        own = F.filter("keys", lambda x: F.pmod(F.xxhash64(F.lit(2), x), F.lit(parts)) == i) if parts > 1 else F.col("keys")
        found = longest(F.transform(own, lambda x: F.xxhash64(x)), F.transform(own, lambda x: F.xxhash64(F.lit(1), x)))
        judged = judged.withColumn("found", found).withColumn("listed", F.get(own, F.col("found.nth")))
        longer = F.col("listed").isNotNull() & (F.col("rule").isNull() | (
            F.array_position("keys", F.col("listed")) < F.array_position("keys", F.col("rule"))))
        judged = judged.withColumns({
            "rule": F.when(longer, F.col("listed")).otherwise(F.col("rule")),
            "verdict": F.when(longer, F.when(F.col("found.blocks"), "block").otherwise("allow")).otherwise(F.col("verdict")),
        }).drop("found", "listed")
        judged = stored(judged, "judged") if parts > 1 else judged
    return judged.drop("keys")


def url_verdicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's host and path with the rule that decides on it and the verdict."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, base_dir, "pages", ["page_id", "url"]), rules).drop("url")
