"""Collocations: phrases whose words stand together far more often than apart.

Phrases grow by one word at a time. Two neighbouring phrases of frequent words
make a longer one, and only phrases that are frequent themselves grow on. The
most frequent phrases of each step get small numbers, so pairs of them are
counted in dense square tiles; all other pairs are sorted and counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.storage import stored
from martforge.llm.words import BYTE_BASE, BYTE_VALUES, WORD_BASE, mixed, window_hashes

MAX_WORDS = 3
MIN_COUNT = 10
PERCENT = 50  # a phrase that a longer one explains to this part is left out
TOP = 2000
NO_LANGUAGE = "und"

SEGMENT = 1 << 19  # bytes of text hashed at once
PAIRS = 1 << 19  # pairs counted at once
RANKED = 8192
SIDE = 1024  # ranks along each side of a tile
DENSE = SIDE * SIDE // 64  # pairs that make a tile dense
SLOT_BITS = 27

IS_BREAK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\x0b\x0c\r"])
IS_GAP = IS_BREAK | np.isin(np.arange(256), [9, 32])
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The id of a phrase from those of its first and its last words."""
    return mixed(left * np.uint64(WORD_BASE) + right)


def segments(source: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Words of the texts, cut between pieces: the bytes in lower case, start and
    end of each word, its piece, its text's language and its id. Equal words of
    two languages have different ids."""
    for rows in source:
        texts = rows.column("text").fill_null("").cast(pa.large_string())
        langs = rows.column("lang").dictionary_encode()
        seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()], np.uint64)
        ended = pc.binary_join_element_wise(texts, *pa.array(["", "\n"], pa.large_string()))  # each text ends with a break
        starts = np.frombuffer(ended.buffers()[1], np.int64)[: len(texts) + 1]
        data = np.frombuffer(ended.buffers()[2], np.uint8)[: starts[-1]]
        breaks = np.flatnonzero(IS_BREAK[data])
        cuts = np.unique(np.append(breaks[np.searchsorted(breaks, np.arange(SEGMENT, len(data), SEGMENT))], len(data) - 1)) + 1
        for a, b in zip(np.append(0, cuts[:-1]), cuts):
            part = FOLDED[data[a:b]]
            inside = np.append(False, ~IS_GAP[part])  # a part ends with a break
            start, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
            if len(start):
                lang = langs.indices.to_numpy()[np.searchsorted(starts, start + a, side="right") - 1]
                ids = mixed(window_hashes(BYTE_VALUES[part], start, end, BYTE_BASE) ^ seeds[lang])
                yield part, start, end, np.cumsum(IS_BREAK[part])[start], langs.dictionary.take(pa.array(lang)), ids


def count_words(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, start, end, _, lang, ids in segments(source):
        ids, first, n = np.unique(ids, return_index=True, return_counts=True)
        text = part.tobytes()
        words = pa.array([text[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids.view(np.int64)), lang.take(pa.array(first)).cast(pa.string()), words, pa.array(n)], names=["id", "lang", "text", "n"]
        )


def counted(left: np.ndarray, right: np.ndarray, ranked: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs and how often each occurs. ``ranked`` are the sorted ids
    that have a rank, ``order`` their ranks."""
    places = [np.minimum(np.searchsorted(ranked, x), len(ranked) - 1) for x in (left, right)]
    known = (ranked[places[0]] == left) & (ranked[places[1]] == right)
    by_rank = np.empty_like(ranked)
    by_rank[order] = ranked
    row, column = (order[p] for p in places)
    tile = np.where(known, row // SIDE * (RANKED // SIDE) + column // SIDE, -1)
    found = []
    for k in np.flatnonzero(np.bincount(tile + 1)[1:] >= DENSE):
        own = tile == k
        cells = np.bincount(row[own] % SIDE * SIDE + column[own] % SIDE, minlength=SIDE * SIDE)
        full = np.flatnonzero(cells)
        corner = k // (RANKED // SIDE) * SIDE, k % (RANKED // SIDE) * SIDE
        found.append((by_rank[corner[0] + full // SIDE], by_rank[corner[1] + full % SIDE], cells[full]))
        known[own], tile[own] = True, -2
    sparse = tile != -2
    left, right = left[sparse], right[sparse]
    _, first, n = np.unique(joined(left, right), return_index=True, return_counts=True)
    found.append((left[first], right[first], n))
    return tuple(np.concatenate(x) for x in zip(*found))


def count_pairs(length: int, bits: np.ndarray, ranked: np.ndarray, order: np.ndarray):
    """Count the phrases of one word more than ``length`` by the two phrases of
    ``length`` words in them, if both may be frequent."""

    def rows_of(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        left, right, n = counted(*(np.concatenate(x) for x in zip(*pairs)), ranked, order)
        return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n)], names=["left", "right", "n"])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, held = [], 0
        for *_, piece, _, ids in segments(source):
            for _ in range(length - 1):
                ids = joined(ids[:-1], ids[1:])
            slot = ids >> np.uint64(64 - SLOT_BITS)
            frequent = (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
            whole = frequent[:-1] & frequent[1:] & (piece[: len(ids) - 1] == piece[length:])
            pairs.append((ids[:-1][whole], ids[1:][whole]))
            held += len(pairs[-1][0])
            if held >= PAIRS:
                yield rows_of(pairs)
                pairs, held = [], 0
        if held:
            yield rows_of(pairs)

    return batches


def with_ids(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in source:
        left, right = (rows.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
        yield pa.RecordBatch.from_arrays([pa.array(joined(left, right).view(np.int64)), *rows.columns], names=["id", "left", "right", "n"])


def slots(frequent: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the leading bits of all ids. Ids that share a
    slot with a frequent one are counted for nothing, and none is missed."""
    slot = F.shiftrightunsigned("id", 64 - SLOT_BITS)
    rows = (
        frequent.groupBy(F.shiftright(slot, 6).alias("at"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(1 << (SLOT_BITS - 6), np.uint64)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def ranks(frequent: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ids of the most frequent phrases, and their ranks: one language
    after the other, so that its phrases share tiles."""
    top = frequent.select("id", "lang", "n").orderBy(F.desc("n"), "id").limit(RANKED).orderBy("lang", F.desc("n"), "id").select("id").toArrow()
    ids = top.column("id").to_numpy().view(np.uint64)
    order = np.argsort(ids)
    return (ids[order], order) if len(ids) else (np.zeros(1, np.uint64), np.zeros(1, np.int64))


def longer(texts: DataFrame, shorter: DataFrame, length: int, min_count: int) -> DataFrame:
    """Frequent phrases of one word more than those in ``shorter``. ``heads`` and
    ``tails`` count their first and last 1, 2, ... words."""
    pairs = (
        texts.mapInArrow(count_pairs(length, slots(shorter), *ranks(shorter)), "left long, right long, n long")
        .groupBy("left", "right")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_count)
        .mapInArrow(with_ids, "id long, left long, right long, n long")
    )
    side = lambda name, *columns: shorter.select(F.col("id").alias(name), *columns)
    return stored(
        pairs.join(side("left", "lang", "heads", F.col("text").alias("begin")), "left")
        .join(side("right", "tails", "last"), "right")
        .select(
            "id", "left", "right", "lang", "n", "last", F.concat_ws(" ", "begin", "last").alias("text"),
            F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails"),
        ),
        "phrases",
    )


def weakest_cut(length: int) -> Column:
    """The cut of a phrase in two that gives the lowest score. Counts below
    10**15 are multiplied exactly."""
    exact = lambda c: f"cast({c} as decimal(15,0))"
    cuts = []
    for k in range(1, length):
        l, r = f"heads[{k - 1}]", f"tails[{length - k - 1}]"
        score = F.expr(f"(cast(1000000 as decimal(7,0)) * ({exact('n')} * {exact('n')})) div ({exact(l)} * {exact(r)})")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.expr(l).alias("l"), F.expr(r).alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    percent: int = PERCENT,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang``, ``rank``,
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two parts, the
    language's words ``n`` and the ``score``, a million times ``a * a / (l * r)``.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends;
    no phrase crosses a piece. A phrase has 2 to ``max_words`` words and occurs
    ``min_count`` times or more. Its parts are those of the cut that gives the
    lowest score. It is left out if a longer phrase holds it in ``percent``
    percent of its places or more. Ties go to the more frequent phrase, then to
    the first one by its bytes.

    Null and empty texts have no words; rows without a language count as ``und``;
    repeated rows count each time. Other columns are not read. Ids are 64-bit
    hashes: among a hundred billion different phrases, one in 200 million shares
    its id with another, whose count it then carries.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).cast("string").alias("text"))
    words = stored(
        texts.mapInArrow(count_words, "id long, lang string, text string, n long").groupBy("id", "lang", "text").agg(F.sum("n").alias("n")),
        "vocabulary",
    )
    counts = F.array("n")
    level = words.filter(F.col("n") >= min_count).select("id", "lang", "n", "text", F.col("text").alias("last"), counts.alias("heads"), counts.alias("tails"))
    levels = []
    for length in range(1, max_words):
        level = longer(texts, level, length, min_count)
        levels.append(level)

    kept = []
    for i, level in enumerate(levels):
        scored = level.withColumn("cut", weakest_cut(i + 2)).select("id", "lang", F.col("text").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
        if i + 1 < len(levels):
            around = levels[i + 1].select(F.explode(F.array("left", "right")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("most"))
            scored = scored.join(around, "id", "left").filter(100 * F.coalesce("most", F.lit(0)) < percent * F.col("a")).drop("most")
        kept.append(scored)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = reduce(DataFrame.unionByName, kept).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
