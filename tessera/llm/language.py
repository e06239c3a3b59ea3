"""Language-model scores by stupid backoff over byte n-grams that are counted in the whole corpus.

Documents are dealt to shards. Each shard's distinct n-grams are counted, summed over all shards in a table that is
partitioned by n-gram, and joined back to the shards that hold them. There every document is scored by the
counts of all other documents and its n-gram scores are summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import slices, text_bytes

#: Bytes in the longest n-gram, and the factor for each step to a shorter one.
ORDER, BACKOFF = 5, 0.4
#: Bytes of text in a shard.
SHARD_BYTES = 8_000_000
#: N-grams of a task that are held back to be summed before they are sent on.
HELD = 1_500_000
#: Context counts are told from n-gram counts by this bit of a code; the order stands above bit 56.
CONTEXT = np.uint64(1 << 55)


def code(grams: np.ndarray, order: int) -> np.ndarray:
    return grams | np.uint64(order << 56)


def longest(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram of order ``ORDER`` that ends at each byte, as a number, and its row; texts start after line ends."""
    grams = np.zeros(len(data), np.uint64)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    place = np.arange(len(data)) - at[row]
    for back in range(ORDER - 1, -1, -1):
        before = np.concatenate((np.full(min(back, len(data)), 10, np.uint8), data[: len(data) - back])) if back else data
        grams = grams << np.uint64(8) | np.where(place >= back, before, np.uint8(10))
    return grams, row


def summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes in order, the sum of their counts, and the index of each given code among them."""
    distinct, where = np.unique(codes, return_inverse=True)
    return distinct, np.bincount(where, counts, len(distinct)).astype(np.int64), where


def neighbours(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same as :func:`summed` for codes that are in order."""
    new = np.concatenate((np.ones(min(len(codes), 1), bool), codes[1:] != codes[:-1]))
    return codes[new], np.add.reduceat(counts, np.flatnonzero(new)) if len(codes) else counts, np.cumsum(new) - 1


def all_orders(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of n-grams of all orders and of their contexts, from those of the longest."""
    codes, numbers = [], []
    for order in range(ORDER, 0, -1):
        context, times, _ = neighbours(grams >> np.uint64(8), counts)
        codes += [code(grams, order), code(context, order) | CONTEXT]
        numbers += [counts, times]
        grams, counts, _ = summed(grams & np.uint64(256 ** (order - 1) - 1), counts)
    return np.concatenate(codes), np.concatenate(numbers)


def shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the n-grams in each shard (``shard``, ``gram``, ``n``)."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def out() -> Iterator[pa.RecordBatch]:
        for shard, parts in held.items():
            grams, counts, _ = summed(*map(np.concatenate, zip(*parts, strict=True)))
            codes, counts = all_orders(grams, counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), shard, np.int32)), pa.array(codes.view(np.int64)), pa.array(counts)], ["shard", "gram", "n"])
        held.clear()

    for batch in batches:
        for shard in np.unique(batch.column("shard").to_numpy()):
            for part in slices(batch.filter(pa.array(batch.column("shard").to_numpy() == shard)), "text"):
                grams, counts = np.unique(longest(*text_bytes(part.column("text")))[0], return_counts=True)
                held.setdefault(int(shard), []).append((grams, counts))
        if sum(len(g) for parts in held.values() for g, _ in parts) > HELD:
            yield from out()
    yield from out()


def scores(data: np.ndarray, at: np.ndarray, known: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of log scores of each text, and how many of its n-grams backed off.

    ``known`` are the codes of all n-grams of the texts in order and ``total`` their counts in the corpus. A text's
    own n-grams are taken off first.
    """
    rows = len(at) - 1
    grams, row = longest(data, at)
    keys, counts = np.unique(row.astype(np.uint64) << np.uint64(8 * ORDER) | grams, return_counts=True)
    levels = []
    for order in range(ORDER, 0, -1):
        row, grams = keys >> np.uint64(8 * order), keys & np.uint64(256**order - 1)
        _, context, where = neighbours(keys >> np.uint64(8), counts)
        others = total[np.searchsorted(known, code(grams, order))] - counts
        rest = total[np.searchsorted(known, code(grams >> np.uint64(8), order) | CONTEXT)] - context[where]
        shorter, fewer, lower = summed(row << np.uint64(8 * (order - 1)) | grams & np.uint64(256 ** (order - 1) - 1), counts)
        levels.append((others, rest, lower, counts, row))
        keys, counts = shorter, fewer
    below = None
    for others, rest, lower, _, _ in reversed(levels):
        log = np.log(np.maximum(others, 0.5) / np.maximum(rest, 1))  # half a count for a byte that no other text has
        below = log if below is None else np.where(others > 0, log, np.log(BACKOFF) + below[lower])
    others, _, _, counts, row = levels[0]
    row = row.astype(np.int64)
    return np.bincount(row, below * counts, rows), np.bincount(row, counts * (others == 0), rows)


def score(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``) by the other documents.

    Returns ``doc_id``, ``n_bytes``, ``log_score`` (sum of natural logs over all bytes), ``mean_log_score`` and
    ``n_backed_off`` (bytes whose longest n-gram no other document has). Null and empty texts have a sum of zero and a
    null mean. Other columns are left out; repeated rows are scored as separate documents.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // shard_bytes) + 1
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")).repartition(shards, "shard")
    exploded = dealt.mapInArrow(shard_counts, "shard int, gram long, n long")
    corpus = exploded.groupBy("gram").agg(F.sum("n").alias("total"))
    counted = exploded.select("shard", "gram").join(corpus, "gram")

    def run(texts: pa.Table, table: pa.Table) -> pa.Table:
        known = table.column("gram").to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, total = known[order], table.column("total").to_numpy()[order]
        found = []
        for batch in texts.combine_chunks().to_batches():
            for part in slices(batch, "text"):
                data, at = text_bytes(part.column("text"))
                sums, backed = scores(data, at, known, total) if len(data) else (np.zeros(part.num_rows), np.zeros(part.num_rows))
                found.append(pa.table([part.column("doc_id"), pa.array(np.diff(at)), pa.array(sums), pa.array(backed.astype(np.int64))], ["doc_id", "n_bytes", "log_score", "n_backed_off"]))
        return pa.concat_tables(found)

    scored = dealt.groupBy("shard").cogroup(counted.groupBy("shard")).applyInArrow(run, "doc_id long, n_bytes long, log_score double, n_backed_off long")
    return scored.withColumn("mean_log_score", F.expr("log_score / nullif(n_bytes, 0)"))


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document of the ``documents`` table."""
    return score(spark.read.parquet(f"{source_dir}/documents.parquet"))
