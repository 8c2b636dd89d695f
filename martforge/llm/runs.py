"""Periodic runs: stretches of a text that repeat the same words over and over.

A stretch has period ``p`` when words ``p`` apart are equal. Long texts are cut
into overlapping tiles, larger ones for longer periods, and the tiles are solved
on their own. Their findings are stitched by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.storage import stored
from martforge.llm.words import Words, blocks

TILE = 1 << 15  # words
MIN_LENGTH = 12
DENSE = 32  # shorter periods are compared at every word, longer ones at boundaries
NEAR = 8  # words compared around a boundary before whole stretches are
CELLS = 1 << 18  # comparisons held in memory at once


def agreeing(words: np.ndarray, a: np.ndarray, b: np.ndarray, step: int, limit: np.ndarray) -> np.ndarray:
    """For each pair of places, how many words on from there (``step`` 1) or
    back (-1) are equal, up to a limit: the values of a Z-function."""
    found = np.zeros(len(a), np.int64)
    alive, width = np.flatnonzero(limit > 0), NEAR
    while len(alive):
        going = []
        for part in np.array_split(alive, len(alive) * width // CELLS + 1):
            k = found[part, None] + np.arange(width)
            inside = k < limit[part, None]
            k = np.where(inside, k, 0)
            same = inside & (words[a[part, None] + step * k] == words[b[part, None] + step * k])
            full = same.all(axis=1)
            found[part] += np.where(full, width, same.argmin(axis=1))
            going.append(part[full])
        alive, width = np.concatenate(going), min(2 * width, 4096)
    return found


def least_stretch(period):
    """How many words in a row must equal the one a period on."""
    return np.maximum(MIN_LENGTH - period, period)


def merged(period: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping and adjacent intervals of equal period."""
    if not len(period):
        return period, start, stop
    order = np.lexsort((start, period))
    period, start, stop = period[order], start[order], stop[order]
    base = np.cumsum(np.append(0, np.diff(period) > 0)) * (stop.max() + 2)
    reach = np.maximum.accumulate(stop + base)
    new = np.flatnonzero(np.append(True, start[1:] + base[1:] > reach[:-1]))
    return period[new], start[new], np.maximum.reduceat(stop, new)


def dense_periods(words: np.ndarray, left: np.ndarray, periods: range) -> list[np.ndarray]:
    """Period, start and stop of all stretches whose words equal those a period
    on. ``left`` counts the words from each word to the end of its text."""
    found = [np.zeros((3, 0), np.int64)]
    for p in periods:
        if p >= len(words):
            break
        same = np.zeros(len(words) - p + 2, np.int8)
        np.logical_and(words[:-p] == words[p:], left[:-p] > p, out=same[1:-1])
        edges = np.flatnonzero(np.diff(same))
        start, stop = edges[::2], edges[1::2]
        long = stop - start >= least_stretch(p)
        if long.any():
            found.append(np.stack([np.full(long.sum(), p), start[long], stop[long]]))
    return found


def boundary_periods(words: np.ndarray, bounds: np.ndarray, size: int, most: int, known: np.ndarray) -> np.ndarray:
    """Like ``dense_periods`` for periods from ``size`` to twice that, below ``most``.

    Such a stretch holds at least ``size`` words, so it crosses a boundary if
    these stand ``size`` words apart. From there it is followed both ways, far
    enough to meet what the next boundary finds. Where a shorter period that
    divides this one is known (``known``: period and end by word), the stretch
    is the same and is left out.
    """
    found = [np.zeros((3, 0), np.int64)]
    starts, ends = bounds[:, 0], bounds[:, 1]
    counts = np.maximum(0, -(-(ends - starts - size) // size))
    text = np.repeat(np.arange(len(bounds)), counts)
    at = starts[text] + size * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    spread = np.arange(size, min(2 * size, most))
    for part in np.array_split(np.arange(len(at)), len(at) * size // CELLS + 1):
        a, end = at[part, None], ends[text[part], None]
        b = a + spread
        inside = b < end
        same = inside & (words[a] == words[np.where(inside, b, 0)])
        same &= (known[0][a] == 0) | (b >= known[1][a]) | (spread % np.maximum(known[0][a], 1) != 0)
        i, j = np.nonzero(same)
        a, p, t = at[part[i]], spread[j], text[part[i]]
        ahead, back = ends[t] - a - p, a - starts[t]
        near = (agreeing(words, a, a + p, 1, np.minimum(ahead, NEAR)) == NEAR) | (
            agreeing(words, a - 1, a + p - 1, -1, np.minimum(back, NEAR)) == NEAR
        )
        a, p, ahead, back = a[near], p[near], ahead[near], back[near]
        start = a - agreeing(words, a - 1, a + p - 1, -1, np.minimum(back, 2 * size))
        stop = a + agreeing(words, a, a + p, 1, np.minimum(ahead, 2 * size))
        long = stop - start >= p
        found.append(np.stack([p[long], start[long], stop[long]]))
    return np.concatenate(found, axis=1)


def periodic(words: np.ndarray, bounds: np.ndarray, most: int) -> np.ndarray:
    """Period, start and stop of the stretches in the texts ``bounds`` (start and
    end of each in ``words``) for all periods below ``most``."""
    left = np.zeros(len(words), np.int64)
    for start, end in bounds:
        left[start:end] = np.arange(end - start, 0, -1)
    found = dense_periods(words, left, range(1, min(DENSE, most)))
    known = np.zeros((2, len(words)), np.int64)

    def learn(stretches: np.ndarray) -> None:
        for p, start, stop in zip(*stretches):
            part = known[:, start : stop + p]
            part[:, (part[1] < stop + p) | ((part[1] == stop + p) & (part[0] > p))] = [[p], [stop + p]]

    learn(np.concatenate(found, axis=1)[:, ::-1])
    size = DENSE
    while size < most:
        stretches = np.stack(merged(*boundary_periods(words, bounds, size, most, known)))
        learn(stretches[:, ::-1])
        found.append(stretches)
        size *= 2
    return np.concatenate(found, axis=1)


def tiles(n: int, tile: int) -> Iterator[tuple[int, int, int, int]]:
    """First word, end, least period and end of periods of the tiles of a text.

    A tile serves periods below an eighth of its size. It shares a quarter and
    ``MIN_LENGTH`` words with the next one, so each tile that a run crosses sees
    enough of it.
    """
    least = 1
    while True:
        for at in range(0, max(1, n - tile // 4 - MIN_LENGTH), tile - tile // 4 - MIN_LENGTH):
            yield at, min(n, at + tile), least, tile // 8
        if tile // 8 > n // 2:
            return
        least, tile = tile // 8, 2 * tile


def schema(id_type: str) -> str:
    return f"id {id_type}, key long, period long, start long, stop long, least long, most long, words array<int>"


def rows_of(ids: pa.Array, keys: pa.Array, columns: list[np.ndarray], words: pa.Array | None = None) -> pa.RecordBatch:
    period, start, stop, least, most = (pa.array(c, pa.int64()) for c in columns)
    words = pa.nulls(len(ids), pa.list_(pa.int32())) if words is None else words
    return pa.RecordBatch.from_arrays(
        [ids, keys, period, start, stop, least, most, words],
        names=["id", "key", "period", "start", "stop", "least", "most", "words"],
    )


def stretches_of(tile: int):
    """Solve texts of one tile where they are read; send out the tiles of others."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(source):
            words = Words(rows.column("text"))
            bounds = np.stack([words.first[:-1], words.first[1:]], axis=1)
            size = bounds[:, 1] - bounds[:, 0]
            short = bounds[(size >= MIN_LENGTH) & (size <= tile)]
            if len(short):
                period, start, stop = periodic(words.hashes, short, int(size[size <= tile].max()) // 2 + 1)
                row = np.searchsorted(words.first, start, side="right") - 1
                nothing = np.zeros(len(row), np.int64)
                first = words.first[row]
                yield rows_of(rows.column("id").take(pa.array(row)), rows.column("key").take(pa.array(row)),
                              [period, start - first, stop - first, nothing, nothing])
            for row in np.flatnonzero(size > tile):
                _, codes = np.unique(words.hashes[slice(*bounds[row])], return_inverse=True)
                for start, end, least, most in tiles(int(size[row]), tile):
                    part = pa.array([codes[start:end].astype(np.int32)], pa.list_(pa.int32()))
                    yield rows_of(rows.column("id").slice(row, 1), rows.column("key").slice(row, 1),
                                  [np.array([x]) for x in (0, start, end, least, most)], part)

    return batches


def solved_tiles(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in source:
        for row in range(len(rows)):
            start, least, most = (rows.column(c)[row].as_py() for c in ("start", "least", "most"))
            words = rows.column("words")[row].values.to_numpy()
            found = periodic(words, np.array([[0, len(words)]]), min(most, len(words) // 2 + 1))
            period, begin, stop = found[:, found[0] >= least]
            same, nothing = pa.array(np.full(len(period), row)), np.zeros(len(period), np.int64)
            yield rows_of(rows.column("id").take(same), rows.column("key").take(same), [period, begin + start, stop + start, nothing, nothing])


def stitched(pieces: DataFrame) -> DataFrame:
    """Whole runs from the pieces that tiles have found: ``start``, ``length``
    and smallest ``period`` of each, listed by document."""
    before = Window.partitionBy("id", "key", "period").orderBy("start", "stop")
    apart = F.col("start") > F.coalesce(F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    runs = (
        pieces.withColumn("new", apart.cast("int"))
        .withColumn("run", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "key", "period", "run")
        .agg(F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length"))
    )
    # A run has the multiples of its period too; all of them span the same words.
    smallest = runs.groupBy("id", "key", "start", "length").agg(F.min("period").alias("period"))
    return smallest.groupBy("id", "key").agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs")
    )


def collapse(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text but those that repeat a run's first period."""
    for rows in source:
        counts, texts = [], []
        for text, runs in zip(rows.column("text"), rows.column("runs")):
            words = (text.as_py() or "").encode().split()  # at ASCII white space only
            counts.append(len(words))
            if runs.is_valid:
                kept = np.ones(len(words), bool)
                for run in runs.as_py():
                    kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [rows.column("id"), pa.array(counts, pa.int64()), rows.column("runs"), pa.array(texts, pa.binary()).cast(pa.string())],
            names=["id", "n_words", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text: str = "text", tile: int = TILE) -> DataFrame:
    """The id, ``n_words``, ``runs`` and ``collapsed`` text of every document.

    A run is a stretch of at least ``MIN_LENGTH`` words and two periods that no
    neighbouring word extends; ``runs`` lists ``start`` (counted in words from
    0), ``length`` and smallest ``period``. ``collapsed`` keeps the first period
    of each run and joins the kept words by one space. Texts of more than
    ``tile`` words are solved by several tasks.

    Null and empty texts have no words, an empty list and an empty text. Rows
    with a null or repeated id are judged each by its own text. Other columns
    are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text)).alias("key"), F.col(text).cast("string").alias("text"))
    found = stored(texts.mapInArrow(stretches_of(tile), schema(kind)), "stretches")
    spread = found.filter("words is not null").repartition("id", "key", "start", "least")
    pieces = found.filter("words is null").unionByName(spread.mapInArrow(solved_tiles, schema(kind)))
    runs = stored(stitched(pieces.select("id", "key", "period", "start", "stop")), "runs")
    runs = runs.select(F.col("id").alias("_id"), F.col("key").alias("_key"), "runs").hint("merge")
    listed = "array<struct<start: long, length: long, period: long>>"
    return (
        texts.join(runs, texts["id"].eqNullSafe(runs["_id"]) & (texts["key"] == runs["_key"]), "left")
        .select("id", "text", "runs")
        .mapInArrow(collapse, f"id {kind}, n_words long, runs {listed}, collapsed string")
        .select(F.col("id").alias(id_col), "n_words", F.coalesce("runs", F.array().cast(listed)).alias("runs"), "collapsed")
    )
