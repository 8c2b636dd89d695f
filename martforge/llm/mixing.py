"""Mixing sources to target weights: how often each document enters a training
mix, by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.splitting import split_words
from martforge.llm.storage import stored

BLOCK = 10_000  # equal rows made at once
RANK_DIGITS = 3
DIGIT_BITS = 12


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...], share: float, most: float
) -> DataFrame:
    """``_source``, ``source_size`` and ``target`` of each source.

    Sources take the weights in turn, by code point with null last, and share
    ``share`` times all sizes by weight. No target is above ``most`` times its
    source; the excess is shared again by weight. Each pass is one aggregate of
    the small table of sources, and caps more sources or ends.
    """
    if not 0 <= share <= most:
        raise ValueError("the mix can't be larger than all sources at their limits")
    spark = sizes.sparkSession
    totals = sizes.groupBy("_source").agg(F.sum("size").alias("source_size")).orderBy(F.col("_source").asc_nulls_last())
    ranked = totals.rdd.zipWithIndex().map(lambda x: (x[0][0], x[0][1], x[1]))
    n = len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % n + 1).cast("int"))
    sources = stored(
        spark.createDataFrame(ranked, "_source string, source_size long, rank long").withColumn("weight", weight), "sources"
    )
    limit = F.col("source_size") * most
    level, capped = 0.0, -1
    while True:
        over = F.col("weight") * level >= limit
        row = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(over, limit)).alias("full"),
            F.sum(F.when(~over, F.col("weight"))).alias("weight"),
            F.count(F.when(over, 1)).alias("capped"),
        ).first()
        if row["capped"] == capped or not row["weight"]:
            break
        capped = row["capped"]
        level = (row["all"] * share - (row["full"] or 0.0)) / row["weight"]
    target = F.least(limit, F.col("weight") * level) if row["weight"] else limit
    return sources.select("_source", "source_size", target.cast("double").alias("target"))


def numbered_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_nth``, which tells equal rows apart. They are counted
    before the shuffle, so a group of any size costs one row until it is spread
    out again."""
    groups = rows.groupBy(*rows.columns).agg(F.count("*").alias("_n"))
    blocks = groups.withColumn("_from", F.explode(F.expr(f"sequence(0L, _n - 1, {BLOCK}L)")))
    last = F.least(F.col("_n"), F.col("_from") + BLOCK) - 1
    return blocks.withColumn("_nth", F.explode(F.sequence("_from", last))).drop("_n", "_from")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    preference: str | None = None,
) -> DataFrame:
    """How often each document enters the mix: the id, ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (``copies * size``).

    A source whose target is r times its size gives every document
    ``floor(r)`` whole copies. The rest is a fixed-size sample: documents are
    ranked by random odds divided by the odds of their inclusion, and the first
    ones are taken until their words reach what is left of the target. One more
    document, the one that comes nearest to the remaining gap, closes it.
    Inclusion is the fraction of r, times a document's ``preference`` over the
    mean preference of its source's words; where that reaches 1, the document is
    certain. Unless a column is named, documents are preferred by their share of
    different words.

    Where the ranking stops is found from sums over 4096 rank intervals per
    source, refined twice, so no task sees all documents of a source. Random
    numbers come from the id and ``seed``: reruns agree.

    Null texts have size 0 and null sources are one source. Rows with a null or
    repeated id, equal ones too, are drawn one by one. Null preferences count
    as 0.
    """
    words = split_words(F.col(text))
    different = F.try_divide(F.size(F.array_distinct("_words")), F.size("_words"))
    liked = F.col(preference).cast("double") if preference else different
    sizes = stored(
        numbered_rows(
            docs.withColumn("_words", words).select(
                F.col(id_col).alias("_id"),
                F.xxhash64(F.col(text)).alias("_key"),
                F.col(source).cast("string").alias("_source"),
                F.size("_words").cast("long").alias("size"),
                F.coalesce(liked, F.lit(0.0)).alias("_liked"),
            )
        ),
        "document-sizes",
    )
    targets = source_targets(sizes, weights, share, most)
    likes = sizes.groupBy("_source").agg(F.try_divide(F.sum(F.col("_liked") * F.col("size")), F.sum("size")).alias("_mean_liked"))
    targets = targets.join(likes, targets["_source"].eqNullSafe(likes["_source"])).drop(likes["_source"])
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(
        targets.withColumn("whole", F.floor(ratio + 1e-12))
        .withColumn("part", F.greatest(F.lit(0.0), ratio - F.col("whole")))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))),
        "source-targets",
    )

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "_id", "_key", "_nth"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    chance = F.least(F.lit(1 - 1e-9), F.greatest(F.lit(1e-9), F.col("part") * F.col("_liked") / F.greatest("_mean_liked", F.lit(1e-12))))
    odds = (uniform / (1 - uniform)) / (chance / (1 - chance))
    top = 1 << (RANK_DIGITS * DIGIT_BITS)
    rank = F.least(F.lit(top - 1), F.floor(odds / (1 + odds) * top)).cast("long")
    ranked = sizes.join(
        targets.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s"))
    ).drop("_s").withColumn("rank", rank)

    stop = rank_limits(ranked, targets)
    marked = ranked.join(stop.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s"))).drop("_s")
    first = F.col("rank") < F.col("stop")
    row = F.struct(F.xxhash64("_id").alias("id"), "_key", "_liked", "_nth")
    closer = F.abs(F.col("gap") - F.col("size")) < F.col("gap")
    last = (
        marked.filter(~first & closer)
        .groupBy("_source")
        .agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")), "rank", row.alias("row"))).alias("x"))
        .select(F.col("_source").alias("_s"), F.col("x.row").alias("_last"))
    )
    one_more = F.coalesce(F.col("_last") == row, F.lit(False))
    copies = F.col("whole") + (first | one_more).cast("long")
    return marked.join(last, F.col("_source").eqNullSafe(F.col("_s")), "left").select(
        F.col("_id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def rank_limits(ranked: DataFrame, targets: DataFrame) -> DataFrame:
    """``_source``, ``stop`` and ``gap``: all documents ranked below ``stop``
    together have at most the words that the source still needs, and ``gap`` is
    what then remains. Each pass fixes one more digit of ``stop``."""
    at = targets.select("_source", F.lit(0).cast("long").alias("stop"), F.col("rest").alias("gap"))
    for digit in reversed(range(RANK_DIGITS)):
        unit = 1 << (digit * DIGIT_BITS)
        span = unit << DIGIT_BITS
        here = at.withColumnRenamed("_source", "_s")
        inside = ranked.select("_source", "rank", "size").join(here, F.col("_source").eqNullSafe(F.col("_s")))
        sums = (
            inside.filter((F.col("rank") >= F.col("stop")) & (F.col("rank") < F.col("stop") + span))
            .groupBy("_source", "stop", "gap", F.floor((F.col("rank") - F.col("stop")) / unit).alias("slot"))
            .agg(F.sum("size").alias("words"))
        )
        along = Window.partitionBy("_source").orderBy("slot")
        fits = (
            sums.withColumn("sum", F.sum("words").over(along))
            .groupBy("_source", "stop", "gap")
            .agg(
                F.min(F.when(F.col("sum") > F.col("gap"), F.col("slot"))).alias("slot"),
                F.max(F.when(F.col("sum") <= F.col("gap"), F.col("sum"))).alias("used"),
            )
            .select(
                F.col("_source").alias("_s"),
                (F.coalesce("slot", F.lit(1 << DIGIT_BITS)) * unit).alias("_on"),
                F.coalesce("used", F.lit(0)).alias("_used"),
            )
        )
        at = stored(
            at.join(fits, F.col("_source").eqNullSafe(F.col("_s")), "left").select(
                "_source",
                (F.col("stop") + F.coalesce("_on", F.lit(0))).alias("stop"),
                (F.col("gap") - F.coalesce("_used", F.lit(0))).alias("gap"),
            ),
            "rank-limits",
        )
    return at
