"""Near-duplicate vectors: p-stable hashing finds candidates, exact cosines decide.

Each table hashes a normalised vector by several random projections, cut into steps of one width, so that close
vectors meet in a bucket of some table. Buckets are compared by blocks of matrix products; a pair counts in the
first table where it meets. Large buckets are cut into blocks that are compared pairwise by separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import connected_components, grouped, mix, stored

#: Hash tables, projections in each, and the width of a step. Two vectors at cosine 0.98 miss each other in all
#: tables in about one case of 30,000, and ones at 0.985 in one of 300,000.
TABLES, PROJECTIONS, WIDTH = 24, 6, 1.0
#: Rows of a bucket that are compared at once.
BLOCK = 1500


def bucket_keys(x: np.ndarray, label: np.ndarray, tables: int, projections: int, width: float) -> np.ndarray:
    """Bucket of each normalised vector in each table; vectors with other labels are in other buckets."""
    random = np.random.default_rng(x.shape[1])
    steps = np.floor((x @ random.standard_normal((x.shape[1], tables * projections))) / width + random.random(tables * projections)).astype(np.int64).astype(np.uint64)
    keys = mix(label.astype(np.int64).astype(np.uint64)[:, None] + np.arange(tables, dtype=np.uint64) * np.uint64(2**40))
    for i in range(projections):
        keys = mix(keys ^ steps.reshape(len(x), tables, projections)[:, :, i])
    return keys.astype(np.int64)


def compare(table: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of linked vectors in one bucket or pair of blocks, their numbers of links and a linked root."""
    ids = table.column("id").to_numpy()
    rows = len(ids)
    x = table.column("vector").combine_chunks().flatten().to_numpy().reshape(rows, -1).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(rows, -1)
    key, block = table.column("key")[0].as_py(), table.column("block").to_numpy()
    linked = x @ x.T >= least
    if table.column("blocks")[0].as_py() != 0:  # two blocks: only pairs between them
        linked &= block[:, None] != block
    np.fill_diagonal(linked, False)
    here = int(np.flatnonzero(keys[0] == key)[0])
    for i in range(here):
        if not linked.any():
            return ids[:0], ids[:0], ids[:0]
        linked &= keys[:, i][:, None] != keys[:, i]
    some = np.flatnonzero(linked.any(1))
    if not len(some):
        return ids[:0], ids[:0], ids[:0]
    linked, ids = linked[np.ix_(some, some)], ids[some]
    root = ids
    while True:
        least_near = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
        if (least_near == root).all():
            break
        root = least_near
    return ids, linked @ table.column("copies").to_numpy()[some], root


def link_vectors(vectors: DataFrame, least: float = 0.98, tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH) -> DataFrame:
    """Links and component of each vector of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors are compared when their labels are equal. Those that are null, zero or hold null or non-finite
    components, or whose label is null, link with nothing. Vectors of different lengths are never linked. Rows that
    repeat a ``vec_id`` count as one vector (the smallest row). Returns ``vec_id``, ``n_links`` (other vectors at
    cosine ``least`` or more), ``component_id`` (smallest id reachable) and ``kept``.
    """
    one = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.label", "v.embedding")
    usable = F.expr("label IS NOT NULL AND size(embedding) > 0 AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity')) AND exists(embedding, c -> c <> 0)")
    rows = stored(one.withColumn("same", F.when(usable, F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64(F.lit(7), "label", "embedding").alias("b")))))
    # copies of a vector are compared once
    distinct = rows.where("same IS NOT NULL").groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("label").alias("label"), F.first("embedding").cast("array<double>").alias("vector"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = part.column("vector").flatten().to_numpy().reshape(-1, size)
                x = x / np.abs(x).max(1, keepdims=True)
                keys = bucket_keys(x / np.linalg.norm(x, axis=1, keepdims=True), part.column("label").to_numpy(), tables, projections, width) ^ int(size)
                yield part.drop_columns(["label"]).append_column("keys", pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.ravel()))

    known = stored(distinct.select("id", "copies", "label", "vector").mapInArrow(hashed, "id long, copies long, vector array<double>, keys array<long>"))
    places = known.select("id", F.explode("keys").alias("key"))
    shared = places.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("cuts"))
    block = F.pmod(F.xxhash64("id"), F.col("cuts")).cast("int")
    placed = places.join(shared, "key").withColumn("block", block)
    # (i, j) as i * cuts + j with i <= j; 0 stands for a bucket of one block, and within a block for i = j
    pairs = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda c: F.struct(F.least(c, F.col("block")).alias("i"), F.greatest(c, F.col("block")).alias("j")))
    placed = placed.withColumn("pair", F.explode(pairs)).withColumn("unit", F.xxhash64("key", "pair.i", "pair.j")).withColumn("blocks", (F.col("pair.i") != F.col("pair.j")).cast("int"))
    units = placed.select("id", "key", "block", "blocks", "unit").join(known, "id").repartition("unit").sortWithinPartitions("unit")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "unit"):
            unit = table.column("unit").to_numpy()
            cuts = np.flatnonzero(np.diff(unit)) + 1
            found = [compare(table.slice(a, b - a), least) for a, b in zip([0, *cuts], [*cuts, len(unit)], strict=True) if b - a > 1]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["id", "links", "root"])

    links = stored(units.mapInArrow(compared, "id long, links long, root long"))
    parts = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = links.groupBy("id").agg(F.sum("links").alias("links")).join(parts, "id")
    groups = distinct.select("same", "id", "copies").join(found, "id", "left")
    return rows.join(groups, "same", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.coalesce("component", "id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def linked_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link all rows of the ``embeddings`` table."""
    return link_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
