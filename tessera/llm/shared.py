"""What several operators need: tables in the shared folder, connected components and word hashes."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Odd multiplier of the polynomial hashes, which are taken modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Spark's setting that deletes shuffle files when the query that made them ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Folder that the driver and every executor can reach (``spark.checkpoint.dir``).

    Only a local session without that setting gets a temporary folder; on a cluster it is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="tessera-llm-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage and survives lost executors, as no executor holds the only copy. The shuffle
    files that led to the table are deleted with the end of its writing.
    """
    conf, path = df.sparkSession.conf, f"{shared_folder(df.sparkSession)}/llm-{uuid.uuid4().hex}"
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same_text(column: Column) -> Column:
    """128 bits that stand for a text in comparisons."""
    return F.struct(F.xxhash64(column).alias("a"), F.xxhash64(F.lit(7), column).alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest member of each component: rows (``id``, ``component``) for every id in ``edges``.

    ``edges`` has long columns ``a`` and ``b``. Each round links every node's larger neighbours to
    its smallest one, then the smaller neighbours too, until all components are stars. Nodes with
    many links are aggregated map-side; their joins are plain equi-joins that Spark can split.
    No edges give no rows.
    """
    spark = edges.sparkSession
    pairs = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        pairs = stored(small.where("a <> b").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(roots)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column after each other and the offset of each row; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (run of bytes other than ASCII white space) and the row it is in.

    ``data`` and ``at`` are what :func:`text_bytes` returns. A word never runs on into the next row.
    """
    size = len(data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = np.zeros(size + 1, bool)
    first[at] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (first[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    length = ends - starts
    words = np.zeros(len(starts), np.uint64)
    live = np.arange(len(starts))
    for i in range(int(length.max())):
        live = live[length[live] > i] if i else live
        words[live] = words[live] * BASE + codes[data[starts[live] + i]]
        if i >= 64 and len(live) < 64:  # a few very long words: one by one
            for k in live:
                words[k] = np.uint64(hash_bytes(data[starts[k] : ends[k]]))
            break
    return mix(words + length.astype(np.uint64)), np.searchsorted(at, starts, side="right") - 1


def counted(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of each row, cut to 44 bits, with their row and count; there are fewer than 2**20 rows."""
    keys = np.sort(rows.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20))
    first = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    return keys[first] & np.uint64(2**44 - 1), (keys[first] >> np.uint64(44)).astype(np.int64), np.diff(np.append(first, len(keys)))


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``size`` words; a row with fewer words has one shingle of them all."""
    if not len(words):
        return words, rows
    out, last = words.copy(), len(words)
    at = np.arange(last)
    for i in range(1, size):
        other = np.minimum(at + i, last - 1)
        out = np.where((at + i < last) & (rows[other] == rows), mix(out * BASE + words[other]), out)
    starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    ends = np.append(starts[1:], last)[np.searchsorted(starts, at, side="right") - 1]
    keep = (at + size <= ends) | np.isin(at, starts)
    return out[keep], rows[keep]


def hash_bytes(data: np.ndarray) -> int:
    """Polynomial hash of a byte string, block by block."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))[data]
    powers = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(codes) - 1, BASE, np.uint64))), dtype=np.uint64)[::-1]
    return int(np.sum(codes * powers, dtype=np.uint64))


def gathered(source: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The slices ``source[start : start + length]`` after each other."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return source[np.repeat(start - (ends - length), length) + np.arange(total)]


class KnownWords:
    """Token ids of words that a worker has met, so that common ones are encoded once.

    ``encode`` takes a list of words and returns their ids after each other and the offset of each
    word. Beyond ``limit`` words the half that was asked for most often stays, which bounds the memory and
    changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 250_000):
        self.encode, self.limit = encode, limit
        self.number: dict[str, int] = {}
        self.ids, self.at, self.asked = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def forget(self) -> None:
        kept = np.sort(np.argsort(-self.asked, kind="stable")[: self.limit // 2])
        words = list(self.number)
        self.number = {words[k]: i for i, k in enumerate(kept.tolist())}
        self.ids, self.at = self.ids_of(kept, np.arange(len(kept) + 1))
        self.asked = self.asked[kept] // 2  # old habits fade

    def numbers(self, words: list[str]) -> np.ndarray:
        """Number of each of the distinct ``words``, good until the next call."""
        if len(self.number) > self.limit:
            self.forget()
        known = self.number
        if new := [w for w in words if w not in known]:
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            ids, at = self.encode(new)
            self.ids, self.at = np.concatenate((self.ids, ids)), np.concatenate((self.at, self.at[-1] + at[1:]))
            self.asked = np.concatenate((self.asked, np.zeros(len(new), np.int64)))
        found = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        self.asked[found] += 1
        return found

    def ids_of(self, numbers: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of rows of words, given by their numbers and the offset of each row: ids and offsets."""
        length = self.at[numbers + 1] - self.at[numbers]
        return gathered(self.ids, self.at[numbers], length), np.concatenate(([0], np.cumsum(length)))[at]


def distinct_words(lists: pa.ListArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct strings of a column of lists, the index of each string in them, and the offset of each row."""
    words = lists.flatten().dictionary_encode()
    at = lists.offsets.to_numpy().astype(np.int64)
    return words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy(), at - at[0]


def slices(batch: pa.RecordBatch, column: str, size: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of ``column`` each.

    Work on texts takes some hundred bytes of memory for each byte of text, so the size bounds a worker's memory.
    """
    step = max(1, int(batch.num_rows * size / max(1, batch.column(column).nbytes)))
    for i in range(0, batch.num_rows, step):
        yield batch.slice(i, step)


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold whole groups, from batches sorted by ``key``: a group is never cut between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(values, values[-1]))
        if last or (held and held[-1].column(key)[-1].as_py() != values[0]):
            if last:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
            else:
                yield pa.Table.from_batches(held)
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def empty_frame(columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame({c: [] for c in columns})
