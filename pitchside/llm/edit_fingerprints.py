"""Fingerprints whose bits differ in proportion to how much of a text was edited.

A randomised edit embedding writes a text out as a longer string: a walk goes
over the characters, repeats each for a number of steps drawn from the
character and the step it was reached at, and then moves on. All texts share
the draws, so after an edit two walks soon fall into step again, and what was
the same text comes out at the same places. Edit distance thus becomes Hamming
distance.

A fingerprint samples ``BITS`` places of that string and keeps one bit of the
character at each. Places are drawn for the string's length so that few of
them move when the length changes a little (jump consistent hashing). Texts
that agree on a whole band of sampled bits are candidates, and the share of
equal bits over the whole fingerprint verifies them.

A search over all documents samples more and longer bands: of two texts at
likeness 0.8, one pair in a thousand shares none of them, and far fewer above.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pitchside.llm.near_duplicates import clusters
from pitchside.llm.words import scrambled

BITS = 512
#: Sampled bits in a band; candidates agree on all bits of one.
BAND = 16
#: Bands that a search over all documents uses, and bits in each.
SEARCH_BANDS, SEARCH_BITS = 128, 28
#: The draws repeat after so many steps.
PERIOD = 127
CLASSES = 64


#: Characters walked over at a time, and texts from which on they are walked together.
GROUP, TOGETHER = 1 << 22, 16


@lru_cache(maxsize=1)
def _walk() -> tuple[np.ndarray, list[list]]:
    """The step, modulo PERIOD, that the walk moves on at: for each class of characters and step it meets one at.

    At every step a bit drawn for the step and the character's class says
    whether to move on. The table comes once as an array over class * PERIOD +
    step, and once as a list for each step, in which a class leads to the next
    step's list and the last item is the step itself.
    """
    moves = (scrambled(np.arange(PERIOD * CLASSES)) & np.uint64(1)).astype(bool).reshape(CLASSES, PERIOD)
    after = np.zeros((CLASSES, 2 * PERIOD + 1), np.uint8)
    for step in reversed(range(2 * PERIOD)):
        after[:, step] = np.where(moves[:, step % PERIOD], (step + 1) % PERIOD, after[:, step + 1])
    entries: list[list] = [[] for _ in range(PERIOD)]
    for step, row in enumerate(after[:, :PERIOD].T.tolist()):
        entries[step] += [entries[i] for i in row] + [step]
    return after[:, :PERIOD].ravel(), entries


def walk(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The step modulo PERIOD, from 0 on, at which the walk meets and leaves each character of each text.

    Texts (code points) are walked side by side, one character of each at a
    time; the last few, much longer ones, are finished one by one.
    """
    table, entries = _walk()
    order = np.argsort([-len(x) for x in texts], kind="stable")
    sizes = np.array([len(texts[i]) for i in order])
    classes = np.concatenate([(texts[i] % CLASSES).astype(np.int16) for i in order]) * np.int16(PERIOD)
    steps = np.zeros(len(classes), np.uint8)
    first = np.cumsum(sizes) - sizes
    at, now, done = first.copy(), np.zeros(len(sizes), np.int16), 0
    while (left := int(np.searchsorted(-sizes, -done))) > TOGETHER:
        at, now = at[:left], table[classes[at[:left]] + now[:left]]
        steps[at] = now
        at += 1
        done += 1
    for i in range(left):
        # Indexed by a class, a step's list gives the next step's, so the walk is a running getitem.
        rest = (classes[at[i]:first[i] + sizes[i]] // PERIOD).astype(np.uint8).tobytes()
        stops = accumulate(rest, getitem, initial=entries[now[i]])
        steps[at[i]:first[i] + sizes[i]] = np.fromiter(map(itemgetter(-1), stops), np.uint8, len(rest) + 1)[1:]
    out: list[np.ndarray] = [steps] * len(texts)
    for i, start, size in zip(order, first, sizes):
        out[i] = np.concatenate([[np.uint8(0)], steps[start:start + size]])
    return out


@lru_cache(maxsize=1)
def _jumps() -> np.ndarray:
    """For each bit (column) the places it moves to, in turn, as the embedding grows without end."""
    keys = scrambled(np.arange(BITS) + 7_001)
    places = [np.zeros(BITS)]
    while places[-1].min() < 1 << 40:
        keys = keys * np.uint64(2862933555777941757) + np.uint64(1)
        places.append(np.floor((places[-1] + 1) * (float(1 << 31) / ((keys >> np.uint64(33)) + np.uint64(1)))))
    return np.stack(places)


def sampled_places(length: int) -> np.ndarray:
    """One place below ``length`` for each bit, spread evenly; a longer string moves only the share it adds."""
    jumps = _jumps()
    return jumps[(jumps < length).sum(axis=0) - 1, np.arange(BITS)].astype(np.int64)


def fingerprints(texts: list[str | None]) -> list[bytes]:
    """``BITS`` bits of each text; all zero for a null or empty one."""
    found, group = [bytes(BITS // 8)] * len(texts), []
    salt = np.arange(BITS, dtype=np.uint64) * np.uint64(0x110000)
    size = 0
    for i, text in enumerate(texts):
        if text:
            group.append((i, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)))
            size += len(text)
        if group and (size > GROUP or i == len(texts) - 1):
            for (k, codes), steps in zip(group, walk([codes for _, codes in group])):
                # Where in the embedding each character's repeats end.
                ends = np.cumsum((np.diff(steps.astype(np.int16)) - 1) % PERIOD + 1)
                at = np.searchsorted(ends, sampled_places(int(ends[-1])), side="right")
                found[k] = np.packbits(scrambled(codes[at] + salt).astype(np.uint8) & 1).tobytes()
            group, size = [], 0
    return found


def add_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with a fingerprint for each text column: {text column: new column}.

    Whole texts count. Null and empty texts have the fingerprint of zeros.
    """
    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts.tolist()), dtype=object)

    return rows.withColumns({new: of(text) for text, new in columns.items()})


def bands(column: str) -> Column:
    """The bands of a fingerprint; two share one if all its bits are equal."""
    digits = BAND // 4
    return F.transform(F.sequence(F.lit(0), F.lit(BITS // BAND - 1)), lambda i: F.concat_ws(
        ":", i, F.substring(F.hex(column), i * digits + 1, F.lit(digits))))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated share of two texts that is the same: 1 for equal fingerprints, 0 if half the bits or more differ."""
    def one(x: bytes | None, y: bytes | None) -> float | None:
        if x is None or y is None:
            return None
        return max(0.0, 1 - 2 * (int.from_bytes(x) ^ int.from_bytes(y)).bit_count() / BITS)

    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=float)


def compare_edits(rows: DataFrame) -> DataFrame:
    """Fingerprints of texts, of edited versions of them, and how like each other they are.

    ``rows`` holds doc_id, text, edited_text and next_id, the document to
    compare with besides. The result has doc_id, fingerprint,
    edited_fingerprint, near_edited and near_next (likenesses), and
    edited_is_candidate, whether text and edited text share a band. near_next
    is null where no row bears next_id. Ids must be unique.
    """
    drawn = (add_fingerprints(rows, {"text": "fingerprint", "edited_text": "edited_fingerprint"})
             .drop("text", "edited_text").checkpoint())
    following = drawn.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return (drawn.join(following, "next_id", "left")
            .withColumn("near_edited", likeness("fingerprint", "edited_fingerprint"))
            .withColumn("near_next", likeness("fingerprint", "next_fingerprint"))
            .withColumn("edited_is_candidate", F.arrays_overlap(bands("fingerprint"), bands("edited_fingerprint")))
            .drop("next_id", "next_fingerprint"))


def search_bands(bits: np.ndarray) -> np.ndarray:
    """A number for each row of ``bits`` and each band; equal ones mean equal bits at all places of the same band."""
    drawn = scrambled(np.arange(SEARCH_BANDS * BITS) + 90_001).reshape(SEARCH_BANDS, BITS)
    places = np.argsort(drawn, axis=1)[:, :SEARCH_BITS]
    keys = np.repeat(np.arange(SEARCH_BANDS, dtype=np.int64)[None, :], len(bits), axis=0)
    for place in places.T:
        keys = 2 * keys + bits[:, place]
    return keys


def edited_groups(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id, fingerprint and group_id for each row of ``docs`` (doc_id, text).

    Texts whose likeness is at least ``least`` are linked, and ``group_id`` is
    the smallest id reachable over links. Null and empty texts are linked with
    nothing. Texts with equal fingerprints are searched for once, and bands
    that very many texts share are compared in blocks, without a cap. Rows that
    repeat an id each give a row, and may bring their links to one another.
    Rows with a null id have no group. Other columns are ignored.
    """
    def banded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = np.unpackbits(np.frombuffer(b"".join(frame.fingerprint), np.uint8)).reshape(len(frame), BITS)
            yield pd.DataFrame({"doc_id": frame.doc_id, "signature": [row.tobytes() for row in bits],
                                "bands": list(search_bands(bits))})

    drawn = (add_fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), {"text": "fingerprint"})
             .withColumn("has_text", F.coalesce(F.col("text") != "", F.lit(False))).drop("text").checkpoint())
    first = drawn.where("has_text and doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
    classes = first.select(F.col("class_id").alias("doc_id"), "fingerprint").mapInPandas(
        banded, "doc_id long, signature binary, bands array<long>").checkpoint()
    # Likeness is 1 less twice the share of bits that differ.
    found = clusters(classes, (1 + least) / 2, "uint8")
    named = (first.join(found, first.class_id == found.doc_id, "left")
             .select("fingerprint", F.lit(True).alias("has_text"), F.coalesce("cluster", "class_id").alias("group_id")))
    return (drawn.join(named, ["fingerprint", "has_text"], "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("group_id")))
