"""Streaming reads of extract files with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over the Parquet files of ``path`` (a folder, a glob, or one
    file), read with ``schema`` rather than an inferred one.

    A single file is streamed through a one-file glob rooted at its folder,
    since the file source lists folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        folder = os.path.dirname(path)
        reader = reader.option("basePath", folder)
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
