"""Text normalisation that Spark has no built-in for.

Removing accents needs Unicode canonical decomposition, which no Spark SQL
function offers, so it runs as an Arrow-batched pandas UDF: one small helper per
batch, while grouping and counting stay in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.strip().lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def _fold_series(texts: pd.Series) -> pd.Series:
    return texts.map(_fold, na_action="ignore")


def fold_accents(c: Column | str) -> Column:
    """Trim, Unicode lower-case, decompose canonically and drop combining marks.
    Mis-decoded text is left as it is."""
    udf = pandas_udf(_fold_series, StringType())
    return udf(F.col(c) if isinstance(c, str) else c)
