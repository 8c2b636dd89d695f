"""The corpus pipeline: from raw documents to the training mix.

Each stage reads what the one before has written, so a lost executor costs at
most one stage. All stages but the last return the columns of ``documents``.

A row is known by its id and text: rows with a null id stay like others, equal
rows are one document from the n-gram Jaccard join on, and an empty table gives
an empty mix.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.leaks import find_leaks
from martforge.llm.mixing import mix_sources
from martforge.llm.quality import quality_rules
from martforge.llm.similar import similar_documents
from martforge.llm.storage import listing, remove_listed, stored
from martforge.llm.templates import drop_recurring_lines

ROW = "_row"
intermediate: list[str] = []  # tables of the latest stage


def stage(step: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that first removes the intermediate tables of the one before. They
    stay if ``docs`` still reads them, because that output isn't written yet."""

    @wraps(step)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        read = {file.rsplit("/", 2)[-2] for file in docs.inputFiles()}
        if not any(path.rsplit("/", 1)[-1] in read for path in intermediate):
            remove_listed(spark, intermediate)
        with listing(intermediate):
            return step(spark, docs, sf_dir)

    return run_stage


def with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that no two different documents share. Rows without
    an id sort last."""
    return docs.withColumn(ROW, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))


@stage
def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that recur across
    their source. Near copies count once here and in
    the line stage, so that the n-gram Jaccard join can keep one of them."""
    judged = quality_rules(docs, copies_once=True).filter("kept").withColumn("text", F.col("cleaned"))
    return judged.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@stage
def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that follow a recurring template."""
    changed = drop_recurring_lines(docs, copies_once=True)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@stage
def similar_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    rows = with_row(docs)
    first = similar_documents(rows.select(ROW, "text"), ROW).filter(F.col(ROW) == F.col("component_id")).select(ROW).distinct()
    return rows.join(first, ROW, "left_semi").dropDuplicates([ROW]).select(docs.columns)


@stage
def leak_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    rows = with_row(docs)
    leaks = find_leaks(rows.select(ROW, "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ROW)
    return rows.join(leaks.select(ROW).distinct(), ROW, "left_anti").select(docs.columns)


@stage
def mix_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix with ``copies``, how often each is read."""
    rows = with_row(docs)
    mix = mix_sources(rows.select(ROW, "text", "source"), ROW).filter("copies > 0").select(ROW, "copies").distinct()
    return rows.join(mix, ROW).select(*docs.columns, "copies")


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("n-gram Jaccard join", similar_stage),
    ("benchmark decontamination", leak_stage),
    ("source mix", mix_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. What a stage has written
    goes when the next one has ended."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, step in STAGES:
        output: list[str] = []
        changed = step(spark, docs, sf_dir)
        with listing(output):
            docs = stored(changed, name.replace(" ", "-"))
        remove_listed(spark, before)
        before = output
    remove_listed(spark, intermediate)
    return docs
