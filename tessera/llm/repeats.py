"""Removal of long passages that occur earlier in the corpus, byte for byte.

Every window of 100 bytes belongs to the run of neighbouring windows that share their smallest hashed 32-byte string.
Equal windows have equal smallest strings, so only runs with the same one are compared. A run that occurs earlier as a
whole is removed at once. Runs that differ, as at the ends of a passage, become a small collection of short strings.
Its Burrows-Wheeler transform is built column by column, one symbol of each string a round, which puts equal
windows next to each other; the earliest of them stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shared import BASE, grouped, mix, slices, stored, text_bytes

#: Bytes in a window, and in the strings that windows are grouped by.
WINDOW, PART = 100, 32
SPREAD = WINDOW - PART + 1
#: Marks the start of a string in the transform; no UTF-8 text holds this byte.
END = 255
#: Strings of one collection.
COLLECTION = 2000
#: Strings with one key from which they are compared window by window, by any number of tasks.
LARGE = 50_000
REMOVED = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``size`` neighbouring values."""
    reach = 1
    while reach * 2 <= size:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[: len(values) - (size - reach)], values[size - reach :]) if size > reach else values


def text_runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows: smallest string, code (hash, whether windows may recur within, length), row and start."""
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none, none, none, none
    codes = mix(np.arange(1, 257, dtype=np.uint64))[data]
    parts, reach, power = codes, 1, int(BASE)
    while reach < PART:
        parts = parts[:-reach] * np.uint64(power) + parts[reach:]
        reach, power = reach * 2, power * power % 2**64
    parts = mix(parts)
    least = sliding(parts, SPREAD, np.minimum)
    size = np.diff(at)
    doc = np.repeat(np.arange(len(size)), size)[: len(least)]
    inside = np.arange(len(least)) + WINDOW <= at[doc + 1]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    start = np.flatnonzero(new)
    if not len(start):
        return none, none, none, none
    length = np.add.reduceat(inside.astype(np.int64), start)
    pieces = -(-length // SPREAD)  # repetitive text has longer runs, which are cut
    each = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start, length = np.repeat(start, pieces) + each * SPREAD, np.minimum(np.repeat(length, pieces) - each * SPREAD, SPREAD)
    chosen = np.flatnonzero(parts[SPREAD - 1 : len(least)] == sliding(least, SPREAD, np.maximum)) + SPREAD - 1
    chosen = np.union1d(chosen, np.flatnonzero(parts[: len(least)] == least))
    twice = np.flatnonzero(parts[chosen[1:]] == parts[chosen[:-1]])
    first = np.searchsorted(chosen[twice], start)
    recurs = np.zeros(len(start), bool)
    there = first < len(twice)
    recurs[there] = chosen[twice[first[there]] + 1] < (start + length + SPREAD - 1)[there]
    recurs |= np.repeat(pieces > 1, pieces)
    ones = np.ones(1, np.uint64)
    powers = np.cumprod(np.concatenate((ones, np.full(len(data) - 1, BASE, np.uint64))), dtype=np.uint64)
    back = np.cumprod(np.concatenate((ones, np.full(len(data) - 1, pow(int(BASE), -1, 2**64), np.uint64))), dtype=np.uint64)
    sums = np.concatenate((ones - ones, np.cumsum(codes * powers, dtype=np.uint64)))
    whole = mix((sums[start + length + WINDOW - 1] - sums[start]) * back[start])
    code = whole & ~np.uint64(255) | (recurs.astype(np.uint64) << np.uint64(7)) | length.astype(np.uint64)
    row = doc[start]
    return least[start].view(np.int64), code.view(np.int64), row, start - at[row]


def window_order(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Positions of all suffixes of a collection of strings, in the order of its Burrows-Wheeler transform.

    Each round puts the next symbol before every string's newest suffix. The place of the longer suffix is the rank of
    that symbol in the transform so far, so a round is one pass over it.
    """
    begin, position = at[:-1], at[1:].copy()
    suffix = position.copy()  # at first the empty suffixes
    symbol = data[position - 1].copy()
    place = np.arange(len(begin))
    while len(place):
        rank = np.empty(len(symbol), np.int64)
        rank[np.argsort(symbol, kind="stable")] = np.arange(len(symbol))
        position = position - 1
        place = rank[place]
        old = np.ones(len(symbol) + len(place), bool)
        old[place] = False
        grown, moved = np.empty(len(old), np.uint8), np.empty(len(old), np.int64)
        grown[old], moved[old] = symbol, suffix
        more = position > begin
        grown[place] = np.where(more, data[position - 1], END)
        moved[place] = position
        symbol, suffix = grown, moved
        place, position, begin = place[more], position[more], begin[more]
    return suffix


def later_windows(data: np.ndarray, at: np.ndarray, where: np.ndarray) -> np.ndarray:
    """For each byte of a collection of strings: whether a window starts there that also starts earlier.

    ``where`` ranks the strings by their place in the corpus (see :func:`distinct_places`).
    """
    order = window_order(data, at)
    string = np.searchsorted(at, order, side="right") - 1
    fits = (string < len(at) - 1) & (order + WINDOW <= at[np.minimum(string + 1, len(at) - 1)])
    order, string = order[fits], string[fits]
    equal = np.zeros(len(order), bool)
    for i in range(0, max(len(order) - 1, 0), 50_000):
        some = order[i : i + 50_001]
        bytes_ = data[some[:, None] + np.arange(WINDOW)]
        equal[i + 1 : i + len(some)] = (bytes_[1:] == bytes_[:-1]).all(1)
    group = np.cumsum(~equal) - 1
    place = where[string] + (order - at[string])
    later = np.zeros(len(data), bool)
    if len(order):
        first = np.minimum.reduceat(place, np.flatnonzero(~equal))
        later[order[place > first[group]]] = True
    return later


def distinct_places(table: pa.Table) -> np.ndarray:
    """A number for each row so that, with an offset added, numbers are in the order of the corpus."""
    doc, copy, start = (table.column(c).to_numpy() for c in ("doc_id", "copy", "start"))
    order = np.lexsort((start, copy, doc))
    new = np.ones(len(order), bool)
    new[1:] = (doc[order][1:] != doc[order][:-1]) | (copy[order][1:] != copy[order][:-1])
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) << 34
    return place + start


def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            key, code, row, start = text_runs(*text_bytes(part.column("text")))
            own = part.select(["doc_id", "copy"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(code), *own.columns, pa.array(start.astype(np.int32))], ["key", "code", "doc_id", "copy", "start"])


def strings_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs that are listed in the column ``found``."""
    for batch in batches:
        batch = batch.filter(pc.is_valid(batch.column("found")))
        for part in slices(batch, "text"):
            _, at = text_bytes(part.column("text"))
            data = b"".join(x.as_buffer().to_pybytes() for x in part.column("text") if x.is_valid)
            found = part.column("found")
            row = np.repeat(np.arange(part.num_rows), found.value_lengths().to_numpy())
            key, start, length = (x.to_numpy() for x in found.flatten().flatten())
            begin = at[row] + start
            texts = [data[i:j] for i, j in zip(begin.tolist(), (begin + length + WINDOW - 1).tolist(), strict=True)]
            own = part.select(["doc_id", "copy"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(key), *own.columns, pa.array(start), pa.array(texts, pa.binary())], ["key", "doc_id", "copy", "start", "string"])


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of the strings that start earlier in a string of the same key, as runs."""
    for table in grouped(batches, "key"):
        key = table.column("key").to_numpy()
        ends = np.append(np.flatnonzero(np.diff(key)) + 1, len(key))
        begin = 0
        while begin < len(key):  # as many whole keys as fit
            end = int(ends[max(np.searchsorted(ends, begin + COLLECTION, side="right") - 1, np.searchsorted(ends, begin, side="right"))])
            part = table.slice(begin, end - begin).combine_chunks()
            begin = end
            data, at = text_bytes(part.column("string").combine_chunks())
            later = later_windows(data, at, distinct_places(part))
            edge = np.flatnonzero(np.diff(np.concatenate(([0], later.view(np.int8), [0]))))
            first, length = edge[::2], edge[1::2] - edge[::2]
            string = np.searchsorted(at, first, side="right") - 1
            own = part.select(["doc_id", "copy"]).take(pa.array(string)).combine_chunks()
            start = part.column("start").to_numpy()[string] + first - at[string]
            yield from pa.table([*own.columns, pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32))], ["doc_id", "copy", "start", "length"]).to_batches()


def repeated_windows(rows: DataFrame) -> DataFrame:
    """Runs of windows (``doc_id``, ``copy``, ``start``, ``length``) that also start earlier in the corpus."""
    runs = rows.select("doc_id", "copy", "text").mapInArrow(runs_of, "key long, code long, doc_id long, copy int, start int").repartition("key")
    earlier = F.rank().over(Window.partitionBy("key", "code").orderBy("doc_id", "copy", "start")) > 1
    every = Window.partitionBy("key")
    differ = (F.min("code").over(every) != F.max("code").over(every)) | (F.col("code").bitwiseAND(128) != 0)
    marked = runs.withColumn("earlier", earlier).withColumn("differ", differ).where("earlier OR differ")
    found = stored(marked.select("key", "doc_id", "copy", "start", F.col("code").bitwiseAND(127).cast("int").alias("length"), "earlier"))
    listed = found.where("NOT earlier").groupBy("doc_id", "copy").agg(F.collect_list(F.struct("key", "start", "length")).alias("found"))
    strings = stored(rows.join(listed, ["doc_id", "copy"], "left").mapInArrow(strings_of, "key long, doc_id long, copy int, start int, string binary"))
    large = strings.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > LARGE).select("key")
    few = strings.join(large, "key", "left_anti").repartition("key").sortWithinPartitions("key").mapInArrow(compared, "doc_id long, copy int, start int, length int")
    # strings that very many texts share only in part are compared window by window
    each = strings.join(large, "key", "left_semi").select("doc_id", "copy", "start", "string", F.explode(F.sequence(F.lit(0), F.length("string") - WINDOW)).alias("i"))
    windows = each.select(F.expr(f"substring(string, i + 1, {WINDOW})").alias("window"), F.struct("doc_id", "copy", (F.col("start") + F.col("i")).alias("start")).alias("place"))
    first = windows.groupBy("window").agg(F.min("place").alias("first"))
    many = windows.join(first, "window").where("place > first").select("place.*", F.lit(1).alias("length"))
    return found.where("earlier").select("doc_id", "copy", "start", "length").unionAll(few).unionAll(many)


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the column ``found`` by the removed spans and the bytes that are left."""
    for batch in batches:
        spans, left = [], []
        for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            own: list[dict[str, int]] = []
            if found.is_valid:
                start, length = (x.to_numpy() for x in found.values.flatten())
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate((start + length + WINDOW - 1)[order])
                new = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
                own = [{"start": int(i), "end": int(j)} for i, j in zip(start[new], end[np.append(new[1:], len(end)) - 1], strict=True)]
                edges = [0, *(x for s in own for x in (s["start"], s["end"])), len(data)]
                data = b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True))
            spans.append(own)
            left.append(data)
        kept = batch.drop_columns(["found"])
        yield kept.append_column("removed", pa.array(spans, REMOVED)).append_column("left", pa.array(left, pa.binary()))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of ``text`` that a 100-byte string covers which also starts earlier in ``docs``.

    Earlier means in a document of smaller ``doc_id`` or further up in the same one; matches never cross documents.
    Adds ``removed`` (spans of bytes, ``start`` and ``end``) and ``left`` (the other bytes; a cut may fall within a
    character). A null text has no bytes. Different texts that share a ``doc_id`` are ordered by a hash; rows
    that repeat both are one document. A null ``doc_id`` counts as the smallest. Other columns are kept.
    """
    rows = docs.drop("removed", "left", "found", "copy", "_id").withColumn("copy", F.hash("text")).withColumnRenamed("doc_id", "_id").withColumn("doc_id", F.coalesce("_id", F.lit(-(2**63))))
    found = repeated_windows(rows).groupBy("doc_id", "copy").agg(F.collect_list(F.struct("start", "length")).alias("found"))
    joined = rows.join(found, ["doc_id", "copy"], "left")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name != "found")
    out = joined.mapInArrow(cut, f"{schema}, removed array<struct<start: int, end: int>>, left binary")
    return out.drop("doc_id", "copy").withColumnRenamed("_id", "doc_id")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text`` and ``n_chars`` counted anew.

    Bytes of a character that a cut has split are dropped; texts of which nothing is left go.
    """
    out = remove_repeats(docs).where("size(removed) = 0 OR length(left) > 0")
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.translate(F.expr("make_valid_utf8(CAST(left AS STRING))"), "\ufffd", ""))
    return out.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is removed from and left of each text of the ``documents`` table."""
    out = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    return out.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("left", 256).alias("kept_sha256"),
    )
