"""URL filters: block and allow rules for hosts and paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_BITS = 32


def split_urls(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return pages.withColumns(
        {
            "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        }
    )


def label_count(host: str) -> Column:
    return F.length(host) - F.length(F.translate(host, ".", "")) + 1


def url_verdicts(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains when the path starts with the rule's path; the longest rule
    wins, then the longest host, then ``block``. Pages without a rule get
    ``default``.

    Each url expands into its host suffixes times its path prefixes, both only
    in the lengths that rules use, so a host of any length costs no more. Expressions meet rules by the first
    bits of their digest, and the full digests decide. Different urls are judged
    once however many pages share them. Null urls have no host and no path.
    Null rule paths stand for every path; rules without a host are ignored.
    """
    rules = (
        rules.filter(F.col("host").isNotNull())
        .select(F.lower("host").alias("_rule_host"), F.coalesce("path", F.lit("")).alias("_rule_path"), "verdict")
        .withColumn("rule", F.concat("_rule_host", "_rule_path"))
        .withColumn("_digest", F.sha2(F.concat_ws("\n", "_rule_host", "_rule_path"), 256))
        .withColumn("_prefix", F.substring("_digest", 1, PREFIX_BITS // 4))
    )
    # Distinct lengths are no more than the longest rule has characters.
    used = lambda length: sorted(row[0] for row in rules.select(length).distinct().collect())
    lengths, labels = used(F.length("_rule_path")), used(label_count("_rule_host"))
    parts = split_urls(pages.select(F.col(id_col), F.col(url).alias("_url")), "_url").drop("_url")
    suffixes = F.array_compact(
        F.array(*[F.when(label_count("host") >= n, F.substring_index("host", ".", -n)) for n in labels]).cast("array<string>")
    )
    in_use = F.array(*[F.lit(n) for n in lengths]).cast("array<int>")
    prefixes = F.transform(
        F.filter(in_use, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    expressions = (
        parts.select("host", "path")
        .distinct()
        .withColumn("_suffix", F.explode(suffixes))
        .withColumn("_part", F.explode(prefixes))
        .select("host", "path", F.sha2(F.concat_ws("\n", "_suffix", "_part"), 256).alias("_full"))
        .withColumn("_prefix", F.substring("_full", 1, PREFIX_BITS // 4))
    )
    order = F.struct(F.length("rule"), F.length("_rule_host"), F.col("verdict") == "block")
    judged = (
        expressions.join(rules, "_prefix")
        .filter(F.col("_full") == F.col("_digest"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), order).alias("_best"))
    )
    return parts.join(judged, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict")
    )
