"""Near-duplicate texts by BagMinHash: weighted Jaccard similarity of their multisets of word shingles.

The count of a shingle in a text is its weight. Points of Poisson processes over time and weight, drawn from the
shingle's hash, fall on the slots of a signature; a slot keeps the earliest point below the shingle's weight, so two
texts agree in a slot with the probability of their weighted similarity. Bands of slots find groups of texts that may
be similar, and exact multiset overlaps decide within them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import connected_components, counted, grouped, mix, shingles, slices, stored, text_bytes, word_hashes

#: Words in a shingle and the least similarity of near duplicates.
SHINGLE, SIMILARITY = 5, 0.8
#: Two texts of similarity 0.8 miss each other in all bands in one case of 20,000.
BANDS, SLOTS_IN_BAND = 25, 5
#: Texts of a group that one task compares at once.
BLOCK = 600


def uniform(state: np.ndarray) -> np.ndarray:
    return ((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(elements: np.ndarray, rows: np.ndarray, weights: np.ndarray, count: int, slots: int) -> np.ndarray:
    """BagMinHash signature (``count`` rows of ``slots`` times) of weighted elements.

    The weights' range is cut into strips 0-1, 1-2, 2-4, 4-8 and so on. Each strip of an element has a process of its
    own, which yields points in order of time until none can be the earliest of a slot any more.
    """
    found = np.full(count * slots, np.inf)
    level = np.ceil(np.log2(weights)).astype(np.int64) + 1  # strips that the weight reaches
    at = np.repeat(np.arange(len(elements)), level)
    strip = np.arange(len(at)) - np.repeat(np.cumsum(level) - level, level)
    low = np.where(strip > 0, 2.0 ** (strip - 1), 0.0)
    width, weight, row = np.maximum(low, 1.0), weights[at], rows[at]
    state = mix(elements[at] + (strip.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))
    time = np.zeros(len(at))
    while len(at):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(uniform(state)) / width
        drawn = mix(state ^ np.uint64(0xA0761D6478BD642F))
        slot = ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(slots)).astype(np.int64)
        inside = low + width * ((drawn >> np.uint64(32)).astype(np.float64) * 2.0**-32) < weight
        np.minimum.at(found, (row * slots + slot)[inside], time[inside])
        live = np.flatnonzero(time < found.reshape(count, slots).max(1)[row])
        at, state, time, row, low, width, weight = (x[live] for x in (at, state, time, row, low, width, weight))
    return found.reshape(count, slots)


def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text with a word: its identity as a sequence of words, and its key in each band."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, row = word_hashes(*text_bytes(part.column("text")))
            if not len(words):
                continue
            rows = np.unique(row)
            row = np.searchsorted(rows, row)
            at = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
            place = (np.arange(len(words)) - at[row]).astype(np.uint64)
            sequence = mix(np.add.reduceat(mix(words + place * np.uint64(0xD6E8FEB86659FD93)), at))
            times = signatures(*counted(*shingles(words, row, SHINGLE)), len(rows), BANDS * SLOTS_IN_BAND).view(np.uint64).reshape(len(rows), BANDS, SLOTS_IN_BAND)
            keys = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), (len(rows), BANDS)).copy()
            for i in range(SLOTS_IN_BAND):
                keys = mix(keys ^ times[:, :, i])
            own = part.drop_columns(["text"]).take(pa.array(rows))
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().astype(np.int64))
            yield own.append_column("words_id", pa.array(sequence.astype(np.int64))).append_column("keys", bands)


def linked(texts: pa.Array, least: float) -> np.ndarray:
    """Number of the first text that each text is linked with, directly or through others, by exact overlap."""
    count = len(texts)
    elements, row, times = counted(*shingles(*word_hashes(*text_bytes(texts)), SHINGLE))
    # the k-th occurrence of a shingle is an element of its own, which makes multisets sets
    each = np.repeat(np.arange(len(elements)), times)
    elements = mix(elements[each] * np.uint64(2**20) + (np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times)).astype(np.uint64))
    row = row[each]
    size = np.bincount(row, minlength=count)
    order = np.argsort(elements, kind="stable")
    elements, row = elements[order], row[order]
    start = np.flatnonzero(np.concatenate(([True], elements[1:] != elements[:-1])))
    # elements that occur in the same texts are one weighted column
    column = np.add.reduceat(mix(row.astype(np.uint64) + np.uint64(1)), start)
    _, first, weight = np.unique(column, return_index=True, return_counts=True)
    length = np.diff(np.append(start, len(elements)))
    first, weight = first[length[first] > 1], weight[length[first] > 1]
    overlap = np.zeros((count, count))
    for i in range(0, len(first), 4096):
        some = first[i : i + 4096]
        members = np.repeat(np.arange(len(some)), length[some])
        matrix = np.zeros((count, len(some)), np.float32)
        matrix[row[np.repeat(start[some], length[some]) + np.arange(len(members)) - np.repeat(np.cumsum(length[some]) - length[some], length[some])], members] = 1
        overlap += (matrix * weight[i : i + 4096].astype(np.float32)) @ matrix.T
    near = overlap >= least * (size[:, None] + size - overlap) - 1e-9
    root = np.arange(count)
    while True:
        nearer = np.minimum(root, np.where(near, root, count).min(1))
        if (nearer == root).all():
            return root
        root = nearer


def near_duplicates(docs: DataFrame, least: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """Class of near duplicates of each row of ``docs`` (``doc_id``, ``text``).

    Texts are compared as multisets of five consecutive words; shorter texts are one shingle. Classes join texts that are
    linked directly or through others. Returns ``doc_id``, ``text_id`` (hash of the text), ``class_id`` (smallest
    ``doc_id`` of the class) and ``kept``, which is true for the document that the class is named after. Null and empty
    texts, and those of white space, are alone in their class. Rows that repeat a ``doc_id`` and text stay together.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    known = stored(rows.mapInArrow(signed, "doc_id long, text_id long, words_id long, keys array<long>"))
    texts = known.groupBy("words_id").agg(F.min(F.struct("doc_id", "text_id")).alias("one"), F.first("keys").alias("keys"))
    places = texts.select("words_id", F.explode("keys").alias("key"))
    met = places.groupBy("key").agg(F.min("words_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = connected_components(places.join(met, "key").select(F.col("words_id").alias("a"), "b"))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("cuts"))
    own = F.pmod(F.xxhash64("id"), F.col("cuts")).cast("int")
    pairs = F.filter(F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda c: F.struct(F.least(c, own).alias("i"), F.greatest(c, own).alias("j"))), lambda p: (F.col("cuts") == 1) | (p["i"] != p["j"]))
    units = groups.join(sizes, "component").select("id", F.explode(pairs).alias("p"), "component").select("id", F.xxhash64("component", "p.i", "p.j").alias("unit"))
    members = units.join(texts.select(F.col("words_id").alias("id"), "one.doc_id", "one.text_id"), "id")
    compared = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").join(members, ["doc_id", "text_id"]).select("unit", "id", "text").repartition("unit").sortWithinPartitions("unit", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "unit"):
            unit = table.column("unit").to_numpy()
            cuts = np.flatnonzero(np.diff(unit)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(unit)], strict=True):
                part = table.slice(a, b - a).combine_chunks()
                ids = part.column("id").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[linked(part.column("text").combine_chunks(), least)])], ["a", "b"])

    classes = connected_components(compared.mapInArrow(compare, "a long, b long"))
    named = known.select("doc_id", "text_id", "words_id").join(classes.withColumnRenamed("id", "words_id"), "words_id", "left").withColumn("component", F.coalesce("component", "words_id"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    found = named.join(names, "component").select("doc_id", "text_id", "class_id").distinct()
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_id"))
        .join(found.select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"), "class_id"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_id") == F.col("_text")), "left")
        .select("doc_id", "text_id", F.coalesce("class_id", "doc_id").alias("class_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, unchanged."""
    gone = near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"))
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_text"]), "left_anti")


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("text_id")
