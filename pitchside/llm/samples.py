"""A bounded random sample of labelled rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, remainder: int) -> Column:
    """Whether a document is kept from training: crc32 of its id, as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == remainder


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``rows`` (all, if it has fewer), chosen by a hash of doc_id.

    The choice depends on the ids alone, so recomputed tasks choose the same rows.
    """
    share = min(1.0, max_rows / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 32)) < int(share * (1 << 32)))
