"""Ranked lexical search without an index: one automaton of all queries' terms reads every document.

The automaton (Aho-Corasick) knows each term with a guard on both sides, so it finds whole terms only, in one pass over
a text and whatever the number of queries. A first scan counts in how many documents each term occurs; a second one scores
the documents and keeps each task's best of every item.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shared import slices

#: Documents returned for each item.
BEST = 50
#: Bytes of item texts whose terms one automaton holds; more items are searched in several blocks.
BLOCK_BYTES = 1_000_000
#: Found pairs of documents and items that a task holds before it drops those that are not among the best.
HELD = 400_000
#: Scores that a task works on at a time.
SCORES = 4_000_000
#: Groups that the tasks' results are first ranked in, so that no item's results meet in one task all at once.
GROUPS = 64
#: ASCII letters and digits and all bytes of other characters make terms; the rest becomes the guard, a blank.
TABLE = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def guarded(text: bytes | None) -> str:
    """A text's bytes as characters, with a guard around every term."""
    return f" {(text or b'').translate(TABLE).decode('latin-1')} "


def terms_of(text: str | None) -> set[str]:
    return set(re.findall("[^ ]+", guarded((text or "").encode())))


class Scanner:
    """Counts known terms in texts."""

    def __init__(self, terms: list[str]):
        import ahocorasick

        self.size = len(terms)
        self.automaton = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            self.automaton.add_word(f" {term} ", i)
        self.automaton.make_automaton()

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms of each text, and the text, term and count of each pair that occurs."""
        lengths, found = np.zeros(len(texts), np.int64), []
        for i, text in enumerate(texts.cast(pa.binary())):
            text = guarded(text.as_py())
            lengths[i] = len(re.findall("[^ ]+", text))
            if self.size:
                here = np.fromiter(map(itemgetter(1), self.automaton.iter(text)), np.int64)
                found.append(here + i * self.size)
        pairs, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
        return lengths, pairs // max(1, self.size), pairs % max(1, self.size), counts


def statistics(docs: DataFrame, terms: list[str]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, with_terms, all_terms, holding = Scanner(terms), 0, 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                lengths, _, term, _ = scanner.scan(part.column("text"))
                with_terms, all_terms = with_terms + int((lengths > 0).sum()), all_terms + int(lengths.sum())
                holding += np.bincount(term, minlength=len(terms))
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *seen.tolist()]), pa.array([with_terms, all_terms, *holding[seen].tolist()])], ["term", "n"])

    totals = {r.term: r.n for r in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return totals.get(-2, 0), totals.get(-1, 0), np.array([totals.get(i, 0) for i in range(len(terms))], np.int64)


def best_of(found: np.ndarray, best: int) -> np.ndarray:
    """The rows (item, score, no id, id) with the ``best`` highest scores of each item; equal scores by id, null last."""
    found = found[:, np.lexsort((found[3], found[2], -found[1], found[0]))]
    start = np.flatnonzero(np.concatenate((np.ones(min(found.shape[1], 1), bool), found[0, 1:] != found[0, :-1])))
    rank = np.arange(found.shape[1]) - np.repeat(start, np.diff(np.append(start, found.shape[1])))
    return found[:, rank < best]


def search_block(docs: DataFrame, items: list[set[str]], best: int) -> DataFrame:
    """The ``best`` documents of each task for each of ``items``: ``item``, ``doc_id``, ``score`` and ``task``."""
    terms = sorted(set().union(*items))
    number = {t: i for i, t in enumerate(terms)}
    n_docs, n_terms, holding = statistics(docs, terms)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    pairs = np.array(sorted((number[t], i) for i, item in enumerate(items) for t in item), np.int64).reshape(-1, 2)
    first, size = np.searchsorted(pairs[:, 0], np.arange(len(terms))), np.bincount(pairs[:, 0], minlength=len(terms))
    item_of, n_items = pairs[:, 1], len(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, held, waiting, least = Scanner(terms), [], 0, np.ones(n_items, np.int64)
        step = max(1, SCORES // max(1, n_items))
        for batch in batches:
            for part in (p.slice(i, step) for p in slices(batch, "text") for i in range(0, p.num_rows, step)):
                lengths, doc, term, count = scanner.scan(part.column("text"))
                shrink = 100 - 50 + (50 * lengths * n_docs) // max(1, n_terms)
                gain = weight[term] * ((1_000_000_000 * count) // (1000 * count + 20 * shrink[doc]))
                scores = np.zeros(len(lengths) * n_items, np.int64)
                times = size[term]  # a term counts for every item that has it
                place = np.repeat(first[term] - (np.cumsum(times) - times), times) + np.arange(times.sum())
                np.add.at(scores, np.repeat(doc * n_items, times) + item_of[place], np.repeat(gain, times))
                scores = scores.reshape(-1, n_items)
                doc, item = np.nonzero(scores >= least)
                ids = part.column("doc_id")
                known, values = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy(zero_copy_only=False)
                held.append(np.array([item, scores[doc, item], known[doc], values[doc]], np.int64))
                waiting += len(doc)
                if waiting > HELD:
                    held = [best_of(np.concatenate(held, axis=1), best)]
                    waiting = held[0].shape[1]
                    full = np.bincount(held[0][0], minlength=n_items) == best
                    lowest = np.full(n_items, np.iinfo(np.int64).max)
                    np.minimum.at(lowest, held[0][0], held[0][1])
                    least = np.where(full, lowest, 1)
        if held:
            item, score, missing, ids = best_of(np.concatenate(held, axis=1), best)
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=missing == 1), pa.array(score)], ["item", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "item long, doc_id long, score long").withColumn("task", F.pmod(F.spark_partition_id(), F.lit(GROUPS)))


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """Rank all ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``best`` documents with a score above zero.
    Equal scores are ordered by ``doc_id``, null last. Rows with one ``item_id`` are one item with the terms of all their
    texts, null included; repeated documents are ranked one by one. Null and empty texts have no terms, so such items
    find nothing. Other columns are left out.
    """
    spark = docs.sparkSession
    asked = items.select(F.col("item_id").cast("long"), "text")
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        texts: dict[int | None, set[str]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect():
            texts.setdefault(row.item_id, set()).update(terms_of(row.text))
        numbers = spark.createDataFrame(list(enumerate(texts)), "item long, item_id long")
        part = search_block(docs, list(texts.values()), best).join(F.broadcast(numbers), "item")
        found = part if found is None else found.unionAll(part)
    order = [F.desc("score"), F.col("doc_id").asc_nulls_last()]
    near = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "task").orderBy(*order))).where(F.col("rank") <= best)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that are lexically closest to each ``benchmark`` item."""
    return search(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
