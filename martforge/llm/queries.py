"""Corpus jobs: each takes a session and the folder holding the corpus tables
(``documents``, ``pages``, ``benchmark`` as Parquet) and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import extraction, leaks, licenses, minmax, mixing, phrases, quality, repeats, secrets, similar, templates, urls


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of one and a half times the
    corpus, in which sources weigh 5, 2 and 1 in turn and no text counts more
    than twice."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the host and path rules on every crawled page."""
    rows = F.inline(F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES]))
    return urls.url_verdicts(table(spark, folder, "pages"), spark.range(1).select(rows))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, counted by kind and listed as spans."""
    found = secrets.scan_secrets(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "checked")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), count("checked"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document, with where they stand."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.xxhash64("text").alias("key"))
    places = licenses.scan_licenses(docs, id_col="key").withColumnRenamed("id", "key")
    exact = lambda c: F.when(F.col("exact"), F.col(c))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    found = places.groupBy("key").agg(
        F.count(exact("label")).alias("n_base"),
        F.min(exact("first_word")).cast("long").alias("first_word"),
        F.max(exact("first_word")).cast("long").alias("last_word"),
        joined(exact("label")).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    words = docs.select("doc_id", "key", F.size(licenses.license_words(F.col("text"))).cast("long").alias("n_words"))
    return words.join(found, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality.quality_rules(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "recurring_share"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the words of any 20-word passage that stands earlier
    in the corpus, as counts and a digest of what is kept."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeats.remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"), F.size("removed").alias("n_passages")
    )


def similar_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: three quarters of their five-word
    shingles in common, directly or through others."""
    return similar.similar_documents(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold test items, with the share of each item they cover."""
    return leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def recurring_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that follow a template recurring across them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return templates.drop_recurring_lines(docs)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page, with its length."""
    found = extraction.extract_main_text(table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def minmax_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with four fifths of their four-word shingles in
    common, and the one document of each group to keep."""
    return minmax.near_duplicates(table(spark, folder, "documents"))
