"""Line dedup: drop lines that follow a template recurring across documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.splitting import split_words, without_lines
from martforge.llm.storage import stored

LEADING = 3
FIELD = "<*>"
COPY = 0.8  # share of recurring lines from which on a text is a near copy


def line_leaves(docs: DataFrame, text: str) -> DataFrame:
    """Lines with their place in the tree: one row for each line with
    ``text_key``, ``line`` (number in the text), ``tokens`` and ``leaf``.

    The tree has a fixed depth: a line goes down by its number of tokens, then
    by its first ``LEADING`` tokens. Tokens with digits are variable fields.
    """
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    numbered = F.filter(
        F.transform(lines, lambda x, i: F.struct(i.alias("line"), x.alias("words"))),
        lambda x: x["words"].rlike(r"[^\x20\x09-\x0D]"),
    )
    tokens = split_words(F.col("x.words"))
    general = F.transform("words", lambda w: F.when(w.rlike("[0-9]"), F.lit(FIELD)).otherwise(w))
    return (
        docs.select(F.xxhash64(F.col(text)).alias("text_key"), F.explode(numbered).alias("x"))
        .select("text_key", "x.line", tokens.alias("words"))
        .select("text_key", "line", general.alias("tokens"))
        .withColumn("leaf", F.xxhash64(F.size("tokens"), *[F.get("tokens", F.lit(k)) for k in range(LEADING)]))
    )


def line_templates(lines: DataFrame, min_constant: float) -> DataFrame:
    """``same`` (hash of a line's tokens) and ``templates``, the hashes of the
    templates that such lines follow.

    One is the line itself. The other keeps only the tokens that most lines of
    the leaf have at their positions, for more than half of the positions after
    the leading ones; the rest are fields. Lines of one template share its
    constant tokens, which are more frequent than the varying ones, so they keep
    the same. Templates of which less than ``min_constant`` are words without
    digits don't count.
    """
    forms = stored(lines.groupBy("leaf", "same").agg(F.first("tokens").alias("tokens"), F.count("*").alias("n")), "line-forms")
    placed = forms.select("leaf", "same", "n", F.posexplode("tokens").alias("at", "token")).filter(F.col("at") >= LEADING)
    often = placed.groupBy("leaf", "at", "token").agg(F.sum("n").alias("often"))
    order = F.struct((-F.col("often")).alias("rank"), (F.col("token") == FIELD).alias("field"), "at", "token")
    ranked = (
        placed.drop("n").join(often, ["leaf", "at", "token"])
        .groupBy(F.col("same").alias("_same"))
        .agg(F.sort_array(F.collect_list(order)).alias("ranked"))
        .select("_same", F.slice("ranked", 1, F.floor(F.size("ranked") / 2).cast("int") + 1).alias("kept"))
    )
    constant = lambda tokens: F.size(F.filter(tokens, lambda x: x != FIELD)) >= F.size(tokens) * min_constant
    fixed = F.concat(F.slice("tokens", 1, LEADING), F.col("kept.token"))
    frame = F.xxhash64("leaf", F.sort_array(F.transform("kept", lambda x: F.struct(x["at"], x["token"]))))
    templates = F.array(F.when(constant(F.col("tokens")), F.col("same")), F.when(constant(fixed), frame))
    return forms.join(ranked, forms["same"] == ranked["_same"], "left").select("same", F.array_compact(templates).alias("templates"))


def count_copies_once(lines: DataFrame, matched: DataFrame, recurring: DataFrame) -> DataFrame:
    """``matched`` with one ``text_key`` for near copies: texts with more than
    ``COPY`` of their words in recurring lines and the same smallest template."""
    hits = matched.join(recurring, "template", "left_semi").groupBy("text_key", "line").agg(F.min("template").alias("copy"))
    words = lines.select("text_key", "line", F.size("tokens").alias("words")).distinct()
    copies = (
        words.join(hits, ["text_key", "line"], "left")
        .groupBy("text_key")
        .agg(F.min("copy").alias("copy"), F.sum("words").alias("all"), F.sum(F.when(F.col("copy").isNotNull(), F.col("words"))).alias("hit"))
        .filter(F.col("hit") > F.col("all") * COPY)
        .select("text_key", "copy")
    )
    return matched.join(copies, "text_key", "left").withColumn("text_key", F.coalesce("copy", "text_key"))


def drop_recurring_lines(
    docs: DataFrame,
    text: str = "text",
    min_documents: int = 10,
    min_constant: float = 0.5,
    copies_once: bool = False,
) -> DataFrame:
    """``docs`` with the lines removed that recur across documents, and
    ``dropped_lines``, their number in each row.

    Lines go down a tree of fixed depth (token
    count, then leading tokens). Where many documents meet in a leaf, each line
    there is a template, and so are the tokens that lines agree on in most
    positions, with fields for those that vary. A leaf can hold many. A template
    recurs when its lines stand in at least ``min_documents`` different texts,
    however large the corpus; exact copies count once. All its lines are dropped.

    With ``copies_once``, texts that consist almost only of recurring lines are
    taken as near copies: those with the same smallest template count once, so a
    group of them keeps its text.

    Null texts stay null; a text of which all lines recur becomes empty. Ids
    don't matter, so null or repeated ones change nothing.
    """
    lines = stored(line_leaves(docs, text), "lines")
    different = lambda df, key: (
        df.select(key, "text_key").distinct().groupBy(key).agg(F.count("*").alias("texts")).filter(F.col("texts") >= min_documents).select(key)
    )
    busy = stored(different(lines, "leaf"), "busy-leaves")
    gathered = stored(lines.join(busy, "leaf", "left_semi").withColumn("same", F.xxhash64("tokens")), "gathered-lines")
    followed = gathered.select("same", "text_key", "line").join(line_templates(gathered, min_constant), "same")
    matched = stored(followed.select("text_key", "line", F.explode("templates").alias("template")), "template-lines")
    counted = count_copies_once(lines, matched, different(matched, "template")) if copies_once else matched
    dropped = (
        matched.join(different(counted, "template"), "template", "left_semi")
        .groupBy("text_key")
        .agg(F.collect_set("line").alias("_dropped"))
    )
    dropped = dropped.withColumnRenamed("text_key", "_dropped_key")
    keyed = docs.withColumn("_text_key", F.xxhash64(F.col(text)))
    return (
        keyed.join(dropped, keyed["_text_key"] == dropped["_dropped_key"], "left")
        .withColumn("_lines", F.when(F.col("_dropped").isNotNull(), F.split(F.col(text), "\n")))
        .withColumns({text: F.coalesce(without_lines("_lines", "_dropped"), F.col(text)), "dropped_lines": F.coalesce(F.size("_dropped"), F.lit(0))})
        .drop("_text_key", "_dropped_key", "_dropped", "_lines")
    )
