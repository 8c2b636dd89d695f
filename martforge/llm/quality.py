"""Quality rules: text statistics of each document, and lines that recur across
the documents of one source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.splitting import split_words, without_lines
from martforge.llm.storage import stored

SYMBOLS = "#*$%&|<>"
WINDOW = 8
SALTS = 16


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` to every row, without any shuffle.

    A word counts as repeated when an eight-word window covering it occurs at
    least twice in the text. Windows are compared by hash; only texts with an
    equal pair of hashes are examined further: their windows are sorted by hash
    and position, and equal neighbours are the repeated ones.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.withColumns({"_words": split_words(F.col(text)), "_lines": lines})
    w = F.col("_words")
    n = F.size(w)
    window_hash = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
    df = df.withColumn(
        "_windows",
        F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), window_hash)).otherwise(
            F.array().cast("array<bigint>")
        ),
    )
    windows = F.col("_windows")
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn(
        "_sorted", F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed)
    )
    ordered = F.col("_sorted")
    same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
    again = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
    df = df.withColumn("_starts", F.sort_array(F.transform(again, lambda x: x["i"])))
    starts = F.col("_starts")
    covered = F.transform(
        starts, lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - s, F.lit(WINDOW)))
    )
    total = lambda numbers: F.aggregate(numbers, F.lit(0).cast("long"), lambda sum, x: sum + x)
    found = {
        "n_words": n.cast("long"),
        "word_chars": total(F.transform(w, F.length)),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(total(covered), F.lit(0).cast("long")),
    }
    # As a generated row, the figures are computed once: a filter on one of them
    # is not rewritten into the word and window expressions it stems from.
    row = F.inline(F.array(F.struct(*[c.alias(name) for name, c in found.items()])))
    return df.select(*[c for c in docs.columns if c not in found], row)


def recurring_line_share(
    docs: DataFrame,
    id_col: str,
    text: str,
    source: str,
    min_documents: int,
    copies_above: float | None = None,
) -> DataFrame:
    """``_id``, ``_text`` (hash), ``recurring_share``, the share of a document's
    words in lines that recur across its source, and ``recurring_lines``, their
    numbers in the text.

    Lines are compared by the hash of their lower-case text with digits made
    equal and white space squeezed. A line recurs when it stands in at least
    ``min_documents`` different texts of the source, whatever the size of the
    source and the length of the line; exact copies of one text count once.
    Lines that are mostly numbers, like rows of a table, differ by them and only
    recur word for word.

    With ``copies_above``, texts with a larger share than that are taken as near
    copies: those with the same smallest recurring line count once.
    """
    body = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09\x0B-\x0D]+", " ")
    placed = F.transform(F.split(body, "\n"), lambda line, at: F.struct(F.trim(line).alias("t"), at.alias("at")))
    trimmed = F.filter(placed, lambda line: line["t"] != "")
    measured = F.transform(
        trimmed,
        lambda line: F.struct(
            line["t"].alias("t"), line["at"].alias("at"),
            F.regexp_replace(line["t"], "[0-9]+", "0").alias("alike"), F.size(F.split(line["t"], " ")).alias("words"),
        ),
    )
    numbers = lambda x: F.length(x["alike"]) - F.length(F.translate(x["alike"], "0", ""))
    figures = lambda x: numbers(x) * 2 > x["words"]
    kept = F.transform(
        measured,
        lambda x: F.struct(F.xxhash64(F.when(figures(x), x["t"]).otherwise(x["alike"])).alias("line"), x["words"].alias("words"), x["at"].alias("at")),
    )
    lines = stored(
        docs.select(
            F.col(id_col).alias("_id"),
            F.xxhash64(F.col(text)).alias("_text"),
            F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"),
            F.explode(kept).alias("x"),
        ).select("_id", "_text", "_source", "x.line", "x.words", "x.at"),
        "document-lines",
    )

    def marked(counted: DataFrame) -> DataFrame:
        """The lines with ``_hit`` where one stands in enough different ``_unit``."""
        recurring = (
            counted.select("_source", "line", "_unit")
            .distinct()
            .groupBy("_source", "line")
            .agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_documents)
            .select("_source", "line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"), F.lit(True).alias("_hit"))
        )
        return lines.withColumn("_salt", F.pmod("_text", F.lit(SALTS)).cast("int")).join(recurring, ["_source", "line", "_salt"], "left")

    share = F.sum(F.when(F.col("_hit"), F.col("words")).otherwise(0)) / F.sum("words")
    found = marked(lines.withColumn("_unit", F.col("_text")))
    if copies_above is not None:
        copies = found.groupBy("_text").agg(share.alias("share"), F.min(F.when(F.col("_hit"), F.col("line"))).alias("_copy"))
        copies = copies.filter(F.col("share") > copies_above).select("_text", "_copy")
        found = marked(lines.join(copies, "_text", "left").withColumn("_unit", F.coalesce("_copy", "_text")))
    return found.groupBy("_id", "_text").agg(
        share.alias("recurring_share"), F.collect_set(F.when(F.col("_hit"), F.col("at"))).alias("recurring_lines")
    )


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_documents: int = 10,
    max_recurring_share: float = 0.8,
    copies_once: bool = False,
) -> DataFrame:
    """Judge every document: text statistics, ``recurring_share``,
    ``base_failed``, ``kept``, and ``cleaned``, its text without the lines that
    recur across its source.

    A document fails the base rules when it has fewer than ``min_words`` words
    or more than ``max_repeat_percent`` percent of them repeat. It is also
    rejected when, after removing lines that recur across its source, less than
    ``1 - max_recurring_share`` of its words are left. With ``copies_once``, near
    copies count as one text there, so a group of them isn't rejected as a whole.

    Null texts have no words and fail; null ids and repeated rows are judged by
    their text like any other; null sources form one source. Columns of the
    input named like the added ones are replaced, others are kept.
    """
    share = recurring_line_share(docs, id_col, text, source, min_documents, max_recurring_share if copies_once else None).withColumnsRenamed(
        {"_id": "_share_id", "_text": "_share_text", "recurring_share": "_share", "recurring_lines": "_gone"}
    )
    judged = text_statistics(docs, text).withColumn("_text", F.xxhash64(F.col(text)))
    joined = judged.join(
        share,
        judged[id_col].eqNullSafe(share["_share_id"]) & (judged["_text"] == share["_share_text"]),
        "left",
    )
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent
    )
    return (
        joined.withColumn("_split", F.when(F.size("_gone") > 0, F.split(F.col(text), "\n")))
        .withColumns({"recurring_share": F.coalesce("_share", F.lit(0.0)), "base_failed": failed, "cleaned": F.coalesce(without_lines("_split", "_gone"), F.col(text))})
        .withColumn("kept", ~F.col("base_failed") & (F.col("recurring_share") <= max_recurring_share))
        .drop("_share_id", "_share_text", "_share", "_gone", "_split", "_text")
    )
