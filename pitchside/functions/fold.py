"""ASCII folding of place names for address lookups.

Unicode NFKD decomposition with combining marks removed, then any remaining
non-ASCII character removed. Spark has no built-in Unicode normaliser, so
this is a vectorised pandas UDF; it runs on distinct venue strings only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_text(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    kept = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return kept.encode("ascii", "ignore").decode("ascii").strip()


@F.pandas_udf(StringType())
def ascii_fold(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")
