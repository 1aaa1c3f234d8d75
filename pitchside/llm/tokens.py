"""Byte-level BPE: texts to token ids by a given rank file, and back.

Long texts are cut into overlapping chunks that different tasks split into
pre-tokens. A chunk may begin inside a pre-token, so its first ones need not be
the text's own. But what follows a boundary depends on nothing before it: from the
first boundary that two neighbours share, their pre-tokens are the same. If they share
none, one pre-token, or the letters after an apostrophe, reach over the whole overlap
and end at the same place for both. At these places the text is stitched: the pieces between them are
encoded by themselves, and their ids, put in order, are the text's. Decoding joins
the bytes that the ids stand for.

Ids are stored packed, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.sources.tables import read_table

#: Splits a text into pre-tokens; the pattern that goes with the rank files.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Characters in a chunk, and by how many more it reaches into the next one; longer texts are dealt over tasks.
CHUNK = 16_384
OVERLAP = 256
#: Texts whose ids a task holds at a time.
ROWS_AT_ONCE = 500

_PRE_TOKEN = regex.compile(PRE_TOKENS.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: White space that is one pre-token but too long for the encoder's own splitting, which gives up on it.
_LONG_SPACE = re.compile(rf"{_SPACE}{{10000,}}(?={_SPACE}|\Z)")


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pre_tokens: str = PRE_TOKENS) -> tiktoken.Encoding:
    """The encoder for the content of a rank file, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pre_tokens, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_ids(text: str, ranks: bytes) -> list[int]:
    """Ids of ``text``, however long its white space is."""
    ids, at = [], 0
    for space in _LONG_SPACE.finditer(text) if len(text) > 10_000 else ():
        ids += encoding(ranks).encode_ordinary(text[at:space.start()])
        ids += encoding(ranks, "(?s:.+)").encode_ordinary(space.group())
        at = space.end()
    return ids + encoding(ranks).encode_ordinary(text[at:] if at else text)


def boundaries(chunk: str, is_last: bool) -> tuple[list[int], list[int], int | None]:
    """Where pre-tokens of ``chunk`` begin in its first ``OVERLAP`` characters, in those it shares with the next, and next behind the first.

    The places in the overlap with the next chunk are counted from where that begins.
    """
    # Not behind white space, which splits in another way at the end of a text.
    ends = [0, *(token.end() for token in _PRE_TOKEN.finditer(chunk) if not token.group()[-1].isspace())]
    if not is_last:  # the last one may go on, and a contraction may begin up to three characters from the end
        ends = [end for end in ends if end < len(chunk) - 2]
    return ([end for end in ends if end < OVERLAP], [end - CHUNK for end in ends if end >= CHUNK],
            next((end for end in ends if end >= OVERLAP), None))


def _encoded(rows: DataFrame, ranks: bytes, decode: bool) -> DataFrame:
    """n_tokens and ids of each text, and with ``decode`` the bytes that the ids stand for."""
    shared = rows.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in rows.columns if c != "text"]

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoding(shared.value)
        for frame in (frame.iloc[at:at + ROWS_AT_ONCE] for frame in frames for at in range(0, len(frame), ROWS_AT_ONCE)):
            ids = [np.array(token_ids(text or "", shared.value), "<u4") for text in frame.text]
            out = frame[kept].assign(n_tokens=[len(x) for x in ids], ids=[x.tobytes() for x in ids])
            yield out.assign(decoded=[coder.decode_bytes(x.tolist()) for x in ids]) if decode else out

    schema = ", ".join([f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept]
                       + ["n_tokens long", "ids binary"] + ["decoded binary"] * decode)
    return rows.mapInPandas(encode, schema)


def encode_documents(docs: DataFrame, ranks: bytes, decode: bool = False) -> DataFrame:
    """doc_id, n_tokens and ids for each row of ``docs`` (doc_id, text), whole texts.

    With ``decode`` a column ``decoded`` holds the bytes that the ids stand
    for. Null texts count as empty and have no tokens. Rows that repeat an id
    each give a row. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.char_length("text") > 4 * CHUNK, F.lit(False))

    def chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, text in (x for frame in frames for x in frame[["row", "text"]].itertuples(index=False)):
            starts = range(0, len(text), CHUNK)
            yield pd.DataFrame({"row": row, "start": starts, "is_last": [at + CHUNK >= len(text) for at in starts],
                                "text": [text[at:at + CHUNK + OVERLAP] for at in starts]})

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = pd.DataFrame([boundaries(*x) for x in zip(frame.text, frame.is_last)], columns=["first", "shared", "behind"])
            yield frame[["row", "start"]].join(found.astype({"behind": "Int64"}))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row, doc_id, text, places in (x for frame in frames for x in frame.itertuples(index=False)):
            cuts = sorted({0, *places, len(text)})
            parts = [text[a:b] for a, b in zip(cuts, cuts[1:])]
            yield pd.DataFrame({"row": row, "doc_id": doc_id, "part": range(len(parts)), "text": parts}).astype(
                {"doc_id": "Int64"})

    # The text's hash tells rows apart that repeat an id; copies of a row are numbered.
    long = (docs.where(is_long).groupBy("doc_id", "text").count()
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
            .select(F.xxhash64("doc_id", "text", "copy").alias("row"), "doc_id", "text"))
    found = (long.mapInPandas(chunks, "row long, start long, is_last boolean, text string").repartition("row", "start")
             .mapInPandas(split, "row long, start long, first array<long>, shared array<long>, behind long"))
    agreed = F.array_min(F.array_intersect("first", F.lag("shared").over(Window.partitionBy("row").orderBy("start"))))
    places = (found.select("row", (F.col("start") + F.coalesce(agreed, F.when(F.col("start") > 0, F.col("behind")))).alias("place"))
              .groupBy("row").agg(F.collect_set("place").alias("places")))
    parts = (long.join(places, "row").select("row", "doc_id", "text", "places")
             .mapInPandas(cut, "row long, doc_id long, part int, text string").repartition("row", "part"))
    columns = ["ids", *["decoded"] * decode]
    joined = (_encoded(parts, ranks, decode).groupBy("row", "doc_id")
              .agg(F.sum("n_tokens").alias("n_tokens"), *[F.expr(
                  f"listagg({c}) within group (order by part)").alias(c) for c in columns]).drop("row"))
    return _encoded(docs.where(~is_long), ranks, decode).unionByName(joined)


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default the English one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    return encode_documents(read_table(spark, base_dir, "documents"), read_ranks(), decode=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
