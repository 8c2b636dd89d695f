"""Words of a text as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def split_words(text: Column, gaps: str = SPACES) -> Column:
    """The words between the ``gaps`` of a text; none for null.

    Splitting takes time in proportion to the text. Extracting all matches of a
    word pattern copies the whole text for each word.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gaps), "")


def without_lines(lines: str, numbers: str) -> Column:
    """The text made of the array ``lines`` without the lines of these
    ``numbers``, in time proportional to both."""
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(numbers))
    return F.array_join(F.transform(kept, lambda i: F.get(F.col(lines), i)), "\n")
