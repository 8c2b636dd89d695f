"""Substring dedup: remove word passages that stand earlier in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.storage import stored
from martforge.llm.words import Words, blocks, list_array

WINDOW = 20
ANCHOR = 6


def anchors(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """For the window at each word, the smallest hash among its grams of
    ``anchor`` words, and where the first such gram stands. Equal windows have
    equal anchors at equal distances."""
    least = words.rolling(anchor)
    at = np.arange(len(least))
    span, reach = window - anchor + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        if len(least) <= step:
            return least[:0], at[:0]
        smaller = least[step:] < least[:-step]
        least = np.where(smaller, least[step:], least[:-step])
        at = np.where(smaller, at[step:], at[:-step])
        reach += step
    return least, at


def anchor_runs(words: Words, window: int, anchor: int):
    """Hash per window, window starts that are in one text, and a mark where the
    anchor changes."""
    least, at = anchors(words, window, anchor)
    starts = np.flatnonzero(words.whole(window)[: len(least)])
    changes = np.ones(len(starts), bool)
    changes[1:] = (np.diff(at[starts]) != 0) | (np.diff(starts) != 1)
    return least, starts, changes


def describe(window: int, anchor: int):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(source):
            words = Words(rows.column("text"))
            least, starts, changes = anchor_runs(words, window, anchor)
            picked = starts[changes]
            lengths = np.diff(np.searchsorted(picked, words.first))
            digests = [
                hashlib.sha256(b" ".join((text.as_py() or "").encode().split())).digest() for text in rows.column("text")
            ]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("key"), pa.array(digests, pa.binary()),
                 list_array(least[picked].view(np.int64), lengths, pa.int64())],
                names=["id", "key", "digest", "anchors"],
            )

    return batches


def candidate_windows(window: int, anchor: int):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(source):
            words = Words(rows.column("text"))
            least, starts, changes = anchor_runs(words, window, anchor)
            shared = rows.column("shared").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            wanted = np.isin(least[starts], shared)
            run = np.cumsum(changes)[wanted]
            starts = starts[wanted]
            if not len(starts):
                continue
            heads = np.flatnonzero(np.diff(run, prepend=-1))
            text = np.searchsorted(words.first, starts[heads], side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(text)), rows.column("key").take(pa.array(text)),
                 pa.array(least[starts[heads]].view(np.int64)),
                 pa.array((starts[heads] - words.first[text]).astype(np.int32)),
                 list_array(words.rolling(window)[starts].view(np.int64), np.diff(heads, append=len(starts)), pa.int64())],
                names=["id", "key", "anchor", "start", "windows"],
            )

    return batches


def cut(window: int):
    def one(text: str | None, starts: list[int] | None, copy: bool):
        words = (text or "").encode().split()
        covered = np.zeros(len(words) + 1, np.int32)
        if copy and len(words) >= window:
            covered[0], covered[-1] = 1, -1
        if starts:
            np.add.at(covered, starts, 1)
            np.add.at(covered, np.asarray(starts) + window, -1)
        gone = np.cumsum(covered) > 0
        edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
        spans = list(zip(edges[::2], edges[1::2]))
        kept, last = [], 0
        for start, end in spans:
            kept += words[last:start]
            last = end
        kept += words[last:]
        return len(words), [{"start": s, "end": e} for s, e in spans], b" ".join(kept).decode()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for rows in blocks(source):
            done = [one(*(x.as_py() for x in row)) for row in zip(*(rows.column(c) for c in ("text", "starts", "copy")))]
            n_words, spans, kept = zip(*done)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(n_words, pa.int64()), pa.array(spans, span), pa.array(kept, pa.string())],
                names=["id", "n_words", "removed", "kept"],
            )

    return batches


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", window: int = WINDOW, anchor: int = ANCHOR
) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also
    starts earlier: in a document with a smaller id, or before in the same one.

    Returns the id, ``n_words``, ``removed`` (maximal intervals of word
    positions, end exclusive) and ``kept`` (the other words, joined by spaces).
    Windows are judged on the input, not on what is left.

    1. Of texts with the same words only the first goes on; in the others every
       window is a repeat.
    2. Each window has an anchor, the smallest hash among its grams of
       ``anchor`` words. Equal windows share it, so windows whose anchor stands
       once in the corpus can't repeat. Anchors are a ninth as many as windows.
    3. The Rabin-Karp hashes of all other windows are gathered by anchor and
       hash; all but the earliest of each are repeats.

    Null and empty texts have no words. Rows with a null id come first; rows
    repeated under one id with the same text count as one document. Windows are
    taken as equal when their 64-bit hashes and their anchors' hashes are.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text)).alias("key"), F.col(text).cast("string").alias("text"))
    same = lambda other: texts["id"].eqNullSafe(other["_id"]) & texts["key"].eqNullSafe(other["_key"])
    described = stored(
        texts.mapInArrow(describe(window, anchor), f"id {kind}, key long, digest binary, anchors array<long>"), "anchors"
    )
    firsts = described.groupBy("digest").agg(F.min(F.struct("id", "key")).alias("x")).select("x.id", "x.key")
    firsts = stored(firsts.withColumn("copy", F.lit(False)), "first-texts")

    renamed = firsts.select(F.col("id").alias("_id"), F.col("key").alias("_key"))
    origin = described.join(
        renamed, described["id"].eqNullSafe(renamed["_id"]) & (described["key"] == renamed["_key"]), "left_semi"
    )
    by_anchor = Window.partitionBy("anchor")
    shared = (
        origin.dropDuplicates(["id", "key"]).select("id", "key", F.explode("anchors").alias("anchor"))
        .withColumn("often", F.count("*").over(by_anchor) > 1)
        .filter("often")
        .groupBy(F.col("id").alias("_id"), F.col("key").alias("_key"))
        .agg(F.collect_set("anchor").alias("shared"))
    )
    windows = (
        texts.join(shared, same(shared))
        .select("id", "key", "text", "shared")
        .mapInArrow(candidate_windows(window, anchor), f"id {kind}, key long, anchor long, start int, windows array<long>")
        .repartition("anchor")
        .select("id", "key", "anchor", "start", F.posexplode("windows").alias("on", "hash"))
        .select("anchor", "hash", F.struct("id", "key", (F.col("start") + F.col("on")).alias("start")).alias("place"))
    )
    repeats = (
        windows.withColumn("first", F.min("place").over(Window.partitionBy("anchor", "hash")))
        .filter("place > first")
        .groupBy(F.col("place.id").alias("id"), F.col("place.key").alias("key"))
        .agg(F.collect_set("place.start").alias("starts"))
    )
    decided = firsts.join(
        repeats.withColumnsRenamed({"id": "r_id", "key": "r_key"}),
        firsts["id"].eqNullSafe(F.col("r_id")) & (firsts["key"] == F.col("r_key")),
        "left",
    ).select(F.col("id").alias("_id"), F.col("key").alias("_key"), "starts", "copy")
    cuts = texts.join(decided, same(decided), "left").select("id", "text", "starts", F.coalesce("copy", F.lit(True)).alias("copy"))
    out = f"id {kind}, n_words long, removed array<struct<start:int,end:int>>, kept string"
    return cuts.mapInArrow(cut(window), out).withColumnRenamed("id", id_col)
