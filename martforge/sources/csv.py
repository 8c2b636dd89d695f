"""Reading raw extracts delivered as headered CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field texts the loader reads as missing values (pandas' default NA tokens).
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def read_csv_extract(
    spark: SparkSession,
    path: str,
    columns: Sequence[tuple[str, str]],
    multiline: bool = True,
) -> DataFrame:
    """Read a headered CSV extract, binding columns by header name.

    Every field is read as text (quotes '"', doubled inner quotes, line breaks
    inside quoted fields), loader NA tokens become null, then each wanted
    column is cast to its type, in the order of ``columns`` (name, type).
    Multi-line parsing makes each file one task, so extracts should arrive as
    many files; turn it off for extracts without line breaks in fields.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    out = []
    for name, type_name in columns:
        text = F.col(f"`{name}`")
        cleaned = F.when(~text.isin(*NA_TOKENS), text)
        out.append((cleaned if type_name == "string" else cleaned.cast(type_name)).alias(name))
    return raw.select(*out)


def write_csv_extract(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` as headered CSV with every text field quoted and leading
    and trailing blanks kept (Spark's CSV writer trims them by default).
    ``compression`` may name a codec such as gzip; readers tell it by the file names."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path, compression=compression)
    )
