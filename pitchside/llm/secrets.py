"""Secrets in texts: known forms, and strings whose characters look random.

Known forms are assignments to names such as ``password``, access key ids and
long runs of hexadecimal digits. Beyond these, a window slides over every long
unbroken string. Its Shannon entropy, kept up from character counts as
characters enter and leave, marks the string if it is high for the string's
character class. An allow-list then clears what is random-looking but public.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.sources.tables import read_table

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
#: Character classes, narrowest first, with the bits a character from which a window counts as random.
CLASSES = ((re.compile(r"[0-9A-Fa-f-]+"), 3.1), (re.compile(r"[A-Za-z0-9]+"), 3.7), (re.compile(r".+"), 3.9))
#: Strings that are no secrets: without a digit or a letter, identifiers in words, uuids, and values that say they are
#: samples. The name before a value's equals sign says nothing about the value.
ALLOWED = re.compile(
    r"[^0-9]*|[^A-Za-z]*|([A-Za-z]{2,}[0-9]{0,4}|[0-9]{1,4})([-_/+=]+([A-Za-z]{2,}[0-9]{0,4}|[0-9]{1,4}))*[-_/+=]*"
    r"|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|(?i:(.*=)?[^=]*(example|sample|placeholder|xxxx)[^=]*=*)")

Span = tuple[int, int, int]


def known_spans(text: str) -> list[Span]:
    """Start, place in KINDS and end of each secret of a known form."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def random_stretch(string: str, bits: float, window: int = WINDOW) -> tuple[int, int] | None:
    """From the first to the last window whose entropy is at least ``bits`` a character."""
    counts: Counter[str] = Counter()
    total, first, last = 0.0, None, 0  # total: sum of n * log2(n) over the window's character counts
    weight = lambda n: n * math.log2(n) if n else 0.0
    for end, char in enumerate(string, 1):
        total += weight(counts[char] + 1) - weight(counts[char])
        counts[char] += 1
        if end > window:
            gone = string[end - window - 1]
            total += weight(counts[gone] - 1) - weight(counts[gone])
            counts[gone] -= 1
        if end >= window and math.log2(window) - total / window >= bits:
            first, last = end - window if first is None else first, end
    return None if first is None else (first, last)


def random_spans(text: str, known: list[Span]) -> list[Span]:
    """Random-looking stretches outside the known secrets, which may be parts of the same unbroken string."""
    found, waiting, reach = [], deque(sorted(known)), 0  # reach: the furthest end of known secrets that start before
    for match in _STRING.finditer(text):
        parts, start = [], max(match.start(), reach)
        while waiting and waiting[0][0] < match.end():
            begin, _, end = waiting.popleft()
            parts.append((start, begin))
            reach = max(reach, end)
            start = max(start, reach)
        for start, end in (*parts, (start, match.end())):
            string = text[start:end]
            if len(string) < WINDOW or ALLOWED.fullmatch(string):
                continue
            bits = next(bits for chars, bits in CLASSES if chars.fullmatch(string))
            if stretch := random_stretch(string, bits):
                found.append((start + stretch[0], 3, start + stretch[1]))
    return found


def named(spans: list[Span]) -> str:
    """kind:start:end of each span, by start and kind."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each row's whole text: doc_id, a count for each known kind, known and spans.

    ``known`` lists the secrets of known forms and ``spans`` all of them, as
    kind:start:end in code points, end exclusive. A null text counts as empty.
    """
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame.text:
                known = known_spans(text or "")
                kinds = [kind for _, kind, _ in known]
                rows.append((*map(kinds.count, range(3)), named(known), named(known + random_spans(text or "", known))))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "known", "spans"])
            out.insert(0, "doc_id", frame.doc_id.to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, known string, spans string")


def masked(text: str, mask: str) -> str:
    """``text`` with each secret, or run of overlapping ones, replaced by ``mask``."""
    known = known_spans(text)
    out, done = [], 0
    for start, _, end in sorted(known + random_spans(text, known)):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced, and ``n_chars``, if there, set anew where a text changed.

    Null texts and all other columns stay.
    """
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else masked(text, mask) for text in texts], dtype=object)

    if "n_chars" not in docs.columns:
        return docs.withColumn("text", clean("text"))
    n_chars = F.col("n_chars") + F.coalesce(F.char_length("new.text") - F.char_length("text"), F.lit(0))
    return (docs.withColumn("new", F.struct(clean("text").alias("text")))
            .withColumns({"text": F.col("new.text"), "n_chars": n_chars}).select(*docs.columns))


def secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document."""
    return find_secrets(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("known", 256).alias("base_sha256"), "spans")
