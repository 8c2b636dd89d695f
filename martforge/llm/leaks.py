"""Benchmark decontamination: find documents that hold the passages of a test
set, also when their parts are reordered."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.storage import stored
from martforge.llm.words import IS_MARK, WORD_BASE, Words, blocks, list_array, window_hashes

SEED = 5
FILTER_BITS = 26
MIN_COVERAGE = 0.6


def seeds_of(size: int):
    """Word hashes and seed hashes of every text, for the test set."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(source):
            words = Words(rows.column("text"), fold_case=True, gaps=IS_MARK)
            whole = np.flatnonzero(words.whole(size))
            yield pa.RecordBatch.from_arrays(
                [rows.column("item"),
                 list_array(words.hashes.view(np.int64), np.diff(words.first), pa.int64()),
                 list_array(words.rolling(size)[whole].view(np.int64), np.diff(np.searchsorted(whole, words.first)), pa.int64())],
                names=["item", "item_words", "seeds"],
            )

    return batches


def seed_filter(seeds: DataFrame, bits: int) -> np.ndarray:
    """A bit for every value of the top ``bits`` bits of a seed. Its size is
    fixed: the driver gets at most ``2 ** (bits - 6)`` numbers."""
    slot = F.shiftrightunsigned("seed", 64 - bits)
    rows = (
        seeds.select(F.shiftrightunsigned(slot, 6).alias("at"), F.expr(f"shiftleft(1L, int(pmod(shiftrightunsigned(seed, {64 - bits}), 64)))").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (bits - 6), np.int64)
    table[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return table.view(np.uint64)


def documents_with_seeds(size: int, shared, bits: int):
    """Documents with a word run that may be in the test set: their word hashes
    and the distinct seeds that passed the filter."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for rows in blocks(source):
            words = Words(rows.column("text"), fold_case=True, gaps=IS_MARK)
            rolled = words.rolling(size)
            slot = rolled >> np.uint64(64 - bits)
            passed = (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)
            hits = np.flatnonzero(passed.astype(bool) & words.whole(size)[: len(rolled)])
            text = np.searchsorted(words.first, hits, side="right") - 1
            for k in np.unique(text):
                seeds = np.unique(rolled[hits[text == k]]).view(np.int64)
                own = words.hashes[words.first[k] : words.first[k + 1]].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").slice(k, 1), rows.column("key").slice(k, 1), list_array(own, np.array([len(own)]), pa.int64()),
                     list_array(seeds, np.array([len(seeds)]), pa.int64())],
                    names=["id", "key", "words", "seeds"],
                )

    return batches


def free_windows(hashes: np.ndarray, free: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows of ``size`` words that are all free."""
    used = np.append(0, np.cumsum(~free))
    return np.flatnonzero(used[size:] == used[: len(hashes) - size + 1])


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (start in item, start in text, length) of matches
    of at least ``least`` words, longest first, none overlapping another.

    Each round finds the greatest length at which free words still match, by
    bisection over Rabin-Karp hashes, and marks all its matches. Memory grows
    with the two texts, also where one phrase fills both.
    """
    free = np.ones(len(item), bool), np.ones(len(text), bool)
    found: list[tuple[int, int, int]] = []

    def windows(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        starts = [free_windows(x, f, size) for x, f in zip((item, text), free)]
        return [(at, window_hashes(x, at, at + size, WORD_BASE)) for x, at in zip((item, text), starts)]

    most = min(len(item), len(text))
    while most >= least:
        low, high = least - 1, most
        while low < high:
            size = (low + high + 1) // 2
            (_, own), (_, other) = windows(size)
            low, high = (size, high) if np.isin(own, other).any() else (low, size - 1)
        if low < least:
            break
        (at, own), (places, other) = windows(low)
        wanted = np.isin(other, own)
        by_hash: dict[int, deque[int]] = {}
        for place, h in zip(places[wanted].tolist(), other[wanted].tolist()):
            by_hash.setdefault(h, deque()).append(place)
        for a, h in zip(at.tolist(), own.tolist()):
            queue = by_hash.get(h, ())
            while queue and free[0][a : a + low].all():
                b = queue.popleft()
                if free[1][b : b + low].all():
                    free[0][a : a + low] = free[1][b : b + low] = False
                    found.append((a, b, low))
        most = low - 1
    return found


def covered(size: int):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in source:
            pairs = zip(rows.column("item_words"), rows.column("words"))
            found = [tiles(a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64), size) for a, b in pairs]
            n_words = [len(a.values) for a in rows.column("item_words")]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("item"), pa.array([len(t) for t in found], pa.int32()),
                 pa.array([sum(x[2] for x in t) / n for t, n in zip(found, n_words)], pa.float64())],
                names=["id", "item", "n_tiles", "coverage"],
            )

    return batches


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    item_col: str = "item_id",
    item_text: str = "text",
    seed: int = SEED,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Pairs of a document and a test item it holds: both ids, ``n_tiles`` and
    ``coverage``, the share of the item's words in common runs of at least
    ``seed`` words. Runs may stand in any order; each word counts once. Case and
    ASCII punctuation don't matter.

    Documents and items meet by seeds, the hashes of all runs of ``seed`` words.
    A bit filter of fixed size drops most documents before any shuffle, however
    large the test set is; the join of seeds then finds the pairs that can reach
    ``min_coverage``, and only these are tiled.

    Null and empty texts match nothing, nor do items of fewer than ``seed``
    words. Repeated rows give one pair.
    """
    spark = docs.sparkSession
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    items = stored(
        benchmark.select(F.col(item_col).alias("item"), F.col(item_text).cast("string").alias("text"))
        .distinct()
        .mapInArrow(seeds_of(seed), f"item {item_kind}, item_words array<long>, seeds array<long>"),
        "items",
    )
    item_seeds = (
        items.select("item", F.size("item_words").alias("n"), F.explode("seeds").alias("seed"))
        .groupBy("item", "n", "seed")
        .agg(F.count("*").alias("places"))
    )
    shared = spark.sparkContext.broadcast(seed_filter(item_seeds, FILTER_BITS))
    hits = stored(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text)).alias("key"), F.col(text).cast("string").alias("text"))
        .mapInArrow(documents_with_seeds(seed, shared, FILTER_BITS), f"id {kind}, key long, words array<long>, seeds array<long>")
        .dropDuplicates(["id", "key"]),
        "documents-with-seeds",
    )
    pairs = (
        hits.select("id", "key", F.explode("seeds").alias("seed"))
        .join(item_seeds, "seed")
        .groupBy("id", "key", "item", "n")
        .agg(F.sum("places").alias("common"))
        .filter(F.col("common") * seed >= F.col("n") * min_coverage)
        .select(F.col("id").alias("_id"), F.col("key").alias("_key"), F.col("item").alias("_item"))
    )
    return (
        hits.join(pairs, hits["id"].eqNullSafe(pairs["_id"]) & (hits["key"] == pairs["_key"]))
        .join(items, F.col("_item").eqNullSafe(items["item"]))
        .select("id", "item", "words", "item_words")
        .mapInArrow(covered(seed), f"id {kind}, item {item_kind}, n_tiles int, coverage double")
        .filter(F.col("coverage") >= min_coverage)
        .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
        .agg(F.max("n_tiles").alias("n_tiles"), F.max("coverage").alias("coverage"))
    )
