"""Min-max hashing: near duplicates by the smallest and largest shingle hashes.

Each permutation of the shingles gives two values of a signature, its smallest
and its largest, so half the hashing gives a signature of full length. Bands of
a few values each bring similar documents together; their whole shingle sets
decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.graph import components
from martforge.llm.similar import classes_of, full_sets, links_within, set_class, shingle_sets
from martforge.llm.storage import stored
from martforge.llm.words import blocks, list_array, mixed

SHINGLE = 4
PERCENT = 80
# Sets with four fifths in common miss each other in all bands once in 300 million
# pairs: (1 - 0.8 ** BAND) ** BANDS.
BANDS = 64
BAND = 6
GROUP_SHINGLES = 4_000_000


def multipliers(count: int) -> np.ndarray:
    """Odd numbers; multiplying by one permutes the 64-bit numbers."""
    return mixed(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def band_keys(sets: list[np.ndarray], bands: int, band: int) -> np.ndarray:
    """One row of ``bands`` keys for each set; none of the sets is empty."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    weights = multipliers(band)
    keys = np.zeros((len(sets), bands), np.uint64)
    for i, factor in enumerate(multipliers(bands * band // 2)):
        order = flat * factor
        for k, value in ((2 * i, np.minimum), (2 * i + 1, np.maximum)):
            keys[:, k // band] += mixed(value.reduceat(order, starts)) * weights[k % band]
    return mixed(keys + np.arange(bands, dtype=np.uint64))


def bands_of(size: int, bands: int, band: int):
    """The band keys of each set. A task sends equal sets once."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for rows in blocks(source):
            new = {}
            for shingles in shingle_sets(rows.column("text"), size):
                name = set_class(shingles)
                if name is not None and name not in sent:
                    new[name] = shingles
            if new:
                sent.update(new)
                keys = band_keys(list(new.values()), bands, band).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(new), pa.int64()), list_array(keys.ravel(), np.full(len(new), bands), pa.int64())],
                    names=["class", "keys"],
                )

    return batches


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE,
    percent: int = PERCENT,
    bands: int = BANDS,
    band: int = BAND,
    group_shingles: int = GROUP_SHINGLES,
) -> DataFrame:
    """The id, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents link when the intersection of their shingle sets is at least
    ``percent`` percent of the union. ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the document that has it.

    Equal sets are one class. Each band key points its classes to the one that
    meets most others in all its bands. Of the classes that its keys point to, a
    class links to the first only, and that one to the rest: a group of copies
    shares these few, so it has hardly more links than classes, and no pairs are
    written out. The classes that keys connect form a group, in which
    full sets are compared; groups of more than ``group_shingles`` shingles are
    cut into blocks, and each pair of blocks is a task of its own.

    Null and empty texts have no shingles, link with nothing and are kept. Rows
    with equal ids are one document, and all of them are kept or none. Rows with
    a null id link like others; they are kept only where nothing links to them.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text)).alias("key"), F.col(text).cast("string").alias("text"))
    members = stored(texts.mapInArrow(classes_of(shingle), f"id {kind}, key long, n_shingles long, class long"), "shingle-classes")

    sent = stored(texts.select("text").mapInArrow(bands_of(shingle, bands, band), "class long, keys array<long>"), "band-keys")
    in_band = sent.select(F.col("class").alias("a"), F.explode("keys").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("a").alias("low"), F.max("a").alias("high"), F.count("*").alias("size")).filter("low < high")
    met = stored(in_band.join(shared.select("band", "size"), "band"), "shared-bands")
    hubs = met.join(met.groupBy("a").agg(F.sum("size").alias("meets")), "a").groupBy("band").agg(F.max(F.struct("meets", F.col("a").alias("b"))).alias("hub"))
    pointed = met.join(hubs, "band").groupBy("a").agg(F.max("hub")["b"].alias("top"), F.collect_set("hub.b").alias("hubs"))
    to_hubs = F.transform("hubs", lambda hub: F.struct(F.col("top").alias("a"), hub.alias("b")))
    links = F.explode(F.concat(F.array(F.struct("a", F.col("top").alias("b"))), to_hubs)).alias("x")
    candidates = pointed.select(links).select("x.a", "x.b").filter("a != b").distinct()
    groups = components(candidates).select(F.col("node").alias("class"), F.col("label").alias("group"))

    one = members.groupBy("class").agg(F.min(F.struct("id", "key")).alias("x"))
    chosen = groups.join(one, "class").select(F.col("x.id").alias("_id"), F.col("x.key").alias("_key"), "class")
    full = stored(
        texts.join(chosen, texts["id"].eqNullSafe(chosen["_id"]) & (texts["key"] == chosen["_key"]))
        .select("text", "class")
        .mapInArrow(full_sets(shingle), "class long, n long, shingles array<long>"),
        "shingle-sets",
    )
    cut = full.select("class", "n").join(groups, "class").groupBy("group").agg(F.ceil(F.sum("n") / group_shingles).cast("int").alias("blocks"))
    sets = (
        full.join(groups.join(cut, "group"), "class")
        .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "class", "shingles")
    )
    linked = components(sets.groupBy("group", "i", "j").applyInArrow(links_within(percent), "a long, b long"))

    labelled = stored(
        members.join(linked, members["class"] == linked["node"], "left").select("id", "n_shingles", F.coalesce("label", "class").alias("label")),
        "labelled",
    )
    named = labelled.filter("label is not null").groupBy("label").agg(F.min("id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return labelled.join(named, "label", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
