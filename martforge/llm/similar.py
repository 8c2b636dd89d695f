"""N-gram Jaccard join: documents whose sets of word shingles overlap."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.graph import components
from martforge.llm.storage import listing, remove_listed, stored
from martforge.llm.words import Words, blocks, distinct, list_array, mixed, window_hashes

SHINGLE = 5
PERCENT = 75
FREQUENT = 30
SPARE = 16  # one frequent-token class for so many shingles
EXTENSION = 6  # prefixes are longer than needed by a shingle for so many
BLOCK_SHINGLES = 4_000_000
SHORT_BASE = 0xA0761D6478BD642F  # texts shorter than a shingle


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z in lower case. A text of
    fewer words is one shingle, one without words has none."""
    words = Words(texts, fold_case=True)
    rolled = words.rolling(size)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if 0 < b - a < size:
            own = words.hashes[a:b]
            sets.append(mixed(window_hashes(own, np.array([0]), np.array([b - a]), SHORT_BASE)))
        else:
            sets.append(distinct(rolled[a : max(a, b - size + 1)]))
    return sets


def set_class(shingles: np.ndarray) -> int | None:
    """One number for equal sets; none for the empty set."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def classes_of(size: int):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(source):
            sets = shingle_sets(rows.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_class(s) for s in sets], pa.int64())],
                names=["id", "key", "n_shingles", "class"],
            )

    return batches


def spare_classes(n: int) -> int:
    """Classes of frequent tokens for sets of n shingles, equal for all n
    between two powers of two."""
    return (1 << (n.bit_length() - 1)) // SPARE


def prefix_size(n: int, percent: int) -> int:
    """How many shingles of a set of n can be missing from a linked set, one
    more, and the extension."""
    return n - -(-n * percent // 100) + 1 + n // EXTENSION


def prefixes(size: int, percent: int):
    """The smallest hashes of each set. A task sends equal sets once."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for rows in blocks(source):
            names, sizes, heads = [], [], []
            for shingles in shingle_sets(rows.column("text"), size):
                name, n = set_class(shingles), len(shingles)
                if n and name not in sent:
                    sent.add(name)
                    names.append(name)
                    sizes.append(n)
                    heads.append(shingles[: prefix_size(n, percent)])
            if names:
                tokens = np.concatenate(heads).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), list_array(tokens, np.array([len(h) for h in heads]), pa.int64())],
                    names=["class", "n", "tokens"],
                )

    return batches


def signatures_of(tokens: np.ndarray, often: np.ndarray, n: int, percent: int) -> np.ndarray:
    """Rare tokens alone, and pairs of frequent tokens that fall into one class.

    Linked sets have more common prefix tokens than there are classes, so they
    share a rare token or two frequent ones of one class. Both sets must use
    equal classes: each writes pairs for the sizes that a smaller partner can have.
    """
    rare = often <= FREQUENT
    found = [tokens[rare]]
    common = np.sort(tokens[~rare])
    for count in sorted({spare_classes(-(-n * percent // 100)), spare_classes(n)}):
        if not count:
            found.append(common)
            continue
        part = common % np.uint64(count)
        for k in np.unique(part):
            own = common[part == k]
            i, j = np.triu_indices(len(own), 1)
            found.append(mixed(own[i] * np.uint64(5) + own[j] + np.uint64(count)))
    return np.unique(np.concatenate(found))


def signatures(percent: int):
    """Signatures of the rarest tokens of each set. Tokens of one set only are
    rarer than all others; they match nothing, but take their part of the prefix."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in source:
            names, keys = [], []
            for name, n, tokens, often in zip(*(rows.column(c) for c in ("class", "n", "tokens", "often"))):
                hashes, times, n = tokens.values.to_numpy().view(np.uint64), often.values.to_numpy(), n.as_py()
                rarest = np.lexsort((hashes, times))[: prefix_size(n, percent) - (n - len(hashes))]
                names.append(name.as_py())
                keys.append(signatures_of(hashes[rarest], times[rarest], n, percent))
            if names:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), list_array(np.concatenate(keys).view(np.int64), np.array([len(k) for k in keys]), pa.int64())],
                    names=["class", "signatures"],
                )

    return batches


def common_tokens(tokens: DataFrame, least: Column) -> DataFrame:
    """``class``, ``n``, ``tokens`` and ``often`` (classes per token) for the
    tokens that several classes have. Classes with fewer than ``least`` of them
    are left out."""
    by_token = Window.partitionBy("token")
    return (
        tokens.withColumns({"often": F.count("*").over(by_token), "low": F.min("class").over(by_token), "high": F.max("class").over(by_token)})
        .filter("low < high")
        .groupBy("class", "n")
        .agg(F.collect_set(F.struct("token", "often")).alias("x"))
        .filter(F.size("x") >= least)
        .select("class", "n", F.col("x.token").alias("tokens"), F.col("x.often").alias("often"))
    )


def full_sets(size: int):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(source):
            sets = shingle_sets(rows.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [rows.column("class"), pa.array([len(s) for s in sets], pa.int64()),
                 list_array(np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets]), pa.int64())],
                names=["class", "n", "shingles"],
            )

    return batches


def link_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set that links lead to.

    Sets are compared through the positions of their shared shingles. First
    each set that has no group yet is compared with all others; then only those
    outside the largest group, because links inside it change nothing and every
    other link has an end outside.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    alive = np.ones(n, bool)
    while True:  # drop shingles of one set, then sets that can't reach the overlap
        _, code, count = np.unique(flat, return_inverse=True, return_counts=True)
        kept = (count[code] > 1) & alive[owner]
        flat, owner, code = flat[kept], owner[kept], code[kept]
        enough = np.bincount(owner, minlength=n) * 100 >= sizes * percent
        if (enough | ~alive).all():
            break
        alive &= enough
    label = np.arange(n)
    if not len(flat):
        return label
    _, code = np.unique(code, return_inverse=True)
    order = np.argsort(code, kind="stable")
    where, ends = owner[order], np.cumsum(np.bincount(code))
    starts = ends - np.bincount(code)
    first = np.searchsorted(owner, np.arange(n + 1))

    def expand(i: int) -> None:
        mine = code[first[i] : first[i + 1]]
        shared = np.bincount(np.concatenate([where[starts[c] : ends[c]] for c in mine]), minlength=n)
        shared[i] = sizes[i]  # with the shingles that no other set has
        linked = np.flatnonzero(shared * 100 >= percent * (sizes[i] + sizes - shared))
        old = np.unique(label[linked])
        if len(old) > 1:
            label[np.isin(label, old)] = old[0]

    done = np.zeros(n, bool)
    alone = np.ones(n, bool)
    for i in np.argsort(-np.bincount(owner, minlength=n), kind="stable"):
        if alive[i] and alone[i]:
            expand(i)
            done[i] = True
            alone &= label != label[i]
    largest = np.bincount(label).argmax()
    for i in np.flatnonzero(alive & ~done):
        if label[i] != label[largest]:
            expand(i)
    return label


def links_within(percent: int):
    def group(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        names = table.column("class").to_numpy()
        label = link_groups([x.values.to_numpy().view(np.uint64) for x in table.column("shingles")], percent)
        moved = label != np.arange(len(label))
        return pa.table({"a": pa.array(names[moved], pa.int64()), "b": pa.array(names[label[moved]], pa.int64())})

    return group


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE,
    percent: int = PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """The id, ``n_shingles`` and ``component_id`` of every document: the
    smallest id reachable by links. Two documents link when the intersection of
    their shingle sets is at least ``percent`` percent of the union.

    1. Equal sets are one class; only classes are compared.
    2. Every class sends a prefix of its shingles in hash order. Classes that
       have too few of them in common with others can't link and are left out.
    3. Of the rest the full sets are written. A class can only link when others
       have ``percent`` percent of its shingles, so texts that merely quote
       passages drop out here. The rarest shingles of those that remain become
       signatures: rare ones alone, frequent ones in pairs.
    4. Classes that share signatures form candidate groups, without writing out
       the pairs in them.
    5. The full sets of each group are compared exactly. Groups of more than
       ``block_shingles`` shingles are cut into blocks, and each pair of blocks
       is a task of its own.

    Null and empty texts have no shingles and link with nothing; rows repeated
    under one id are one document; rows with a null id link like others, and are
    never named as a component unless all its documents have none.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text)).alias("key"), F.col(text).cast("string").alias("text"))
    members = stored(texts.mapInArrow(classes_of(shingle), f"id {kind}, key long, n_shingles long, class long"), "shingle-classes")

    work: list[str] = []  # tables that only the links need
    with listing(work):
        sent = texts.select("text").mapInArrow(prefixes(shingle, percent), "class long, n long, tokens array<long>")
        tokens_of = lambda df, tokens: df.select("class", "n", F.explode(tokens).alias("token"))
        smallest = F.ceil(F.col("n") * percent / 100)  # set that can link
        in_prefix = F.floor(smallest / EXTENSION) + 1
        shared = common_tokens(tokens_of(sent, "tokens"), in_prefix)

        one = members.groupBy("class").agg(F.min(F.struct("id", "key")).alias("x"))
        chosen = shared.select("class").join(one, "class").select(F.col("x.id").alias("_id"), F.col("x.key").alias("_key"), "class")
        full = stored(
            texts.join(chosen, texts["id"].eqNullSafe(chosen["_id"]) & (texts["key"] == chosen["_key"]))
            .select("text", "class")
            .mapInArrow(full_sets(shingle), "class long, n long, shingles array<long>"),
            "shingle-sets",
        )
        shared = common_tokens(tokens_of(full, "shingles"), smallest)
        # Once more: classes that are out no longer make a shingle common.
        shared = common_tokens(tokens_of(stored(shared, "common-shingles"), "tokens"), smallest)
        by_signature = Window.partitionBy("signature")
        candidates = (
            shared.mapInArrow(signatures(percent), "class long, signatures array<long>")
            .select(F.col("class").alias("a"), F.explode("signatures").alias("signature"))
            .withColumn("b", F.min("a").over(by_signature))
            .filter("a > b")
            .select("a", "b")
        )
        groups = components(candidates).select(F.col("node").alias("class"), F.col("label").alias("group"))
        blocks_of = full.select("class", "n").join(groups, "class").groupBy("group").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))
        sets = (
            full.join(groups.join(blocks_of, "group"), "class")
            .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "class", "shingles")
        )
        links = sets.groupBy("group", "i", "j").applyInArrow(links_within(percent), "a long, b long")
    linked = components(links)
    remove_listed(docs.sparkSession, work)

    labelled = members.join(linked, members["class"] == linked["node"], "left").select(
        "id", "n_shingles", F.coalesce("label", "class").alias("label")
    )
    labelled = stored(labelled, "labelled")
    named = stored(labelled.filter("label is not null").groupBy("label").agg(F.min("id").alias("component_id")), "components")
    return labelled.join(named, "label", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
