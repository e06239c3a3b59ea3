"""Toxicity by multiple-instance learning: sentences are scored, but only documents have labels.

A sentence's score comes from the telling words and word beginnings in it. A document is toxic if at least one of its sentences is
(noisy-or), or for a reason that no sentence shows (the leak). Training pushes the documents' labels down to the
sentences, so the model also says where a text offends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import stored

#: Most labelled documents, about, that the model is fitted on.
FIT_ROWS = 20_000
#: Most terms in the model, and how far a telling one's toxic documents exceed its share, in standard deviations.
VOCABULARY, EXCESS = 2_000, 4.0
#: Letters of the word beginnings that are terms beside whole words, so that related words share their evidence.
BEGINNINGS = range(3, 9)
#: Document score from which a text counts as toxic, and sentence score from which a sentence is reported.
TOXIC, OFFENDING = 0.3, 0.5
WORD = r"[^\W\d_]+"
SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class Model:
    """Weights of the telling terms, the weight of any sentence that has one, and the leak."""

    weights: dict[str, float]
    bias: float
    leak: float


def terms_of(word: str) -> list[str]:
    """The word itself and its beginnings, which end in ``~``."""
    return [word, *(f"{word[:n]}~" for n in BEGINNINGS if n <= len(word))]


class Reader:
    """Finds the sentences of a text that hold known terms, given with their numbers."""

    def __init__(self, known: dict[str, int]):
        self.words = re.compile(WORD).findall
        self.numbers = lru_cache(200_000)(lambda word: tuple(known[t] for t in terms_of(word) if t in known))

    def instances(self, text: str) -> list[tuple[int, int, list[int]]]:
        """Start, end and terms of each sentence that has any."""
        found = []
        for sentence in SENTENCE.finditer(text):
            if here := set().union(*map(self.numbers, self.words(sentence[0].lower()))):
                found.append((sentence.start(), sentence.end(), sorted(here)))
        return found


def train(bag: np.ndarray, row: np.ndarray, term: np.ndarray, toxic: np.ndarray, terms: int, steps: int = 400, rate: float = 0.1, penalty: float = 0.5) -> tuple[np.ndarray, float, float]:
    """Weights, bias and leak that make the documents' labels likeliest, by gradient steps (Adam).

    Sentence ``i`` is in document ``bag[i]``, and sentence ``row[k]`` holds ``term[k]``. With noisy-or a document is
    clean with probability ``(1 - leak) * prod(1 - s)`` over its sentences' scores ``s``.
    """
    value = np.concatenate((np.zeros(terms), [-2.0, -3.0]))  # term weights, bias, log odds of the leak
    shrink = np.concatenate((np.full(terms, penalty), [0.0, 0.0]))
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        z = np.clip(np.bincount(row, value[term], len(bag)) + value[-2], -30, 30)
        score, leak = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-value[-1]))
        clean = np.exp(np.minimum(np.log1p(-leak) - np.bincount(bag, np.logaddexp(0, z), len(toxic)), -1e-9))
        pull = np.where(toxic, -clean / (1 - clean), 1.0)  # change of the loss with a lower chance of being clean
        of_sentence = pull[bag] * score
        slope = np.concatenate((np.bincount(term, of_sentence[row], terms), [of_sentence.sum(), (pull * leak).sum()])) + shrink * value
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return value[:terms], float(value[-2]), float(1 / (1 + np.exp(-value[-1])))


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    Of more than ``fit_rows`` labelled documents a share of about that size is taken, by a hash of the id. An id with
    both labels counts as toxic. Without labels of both kinds nothing is telling and all texts get the same score.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, fit_rows / max(1, chosen.count()))
    chosen = chosen.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id"))
    total, bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < total:
        return Model({}, 0.0, (bad + 0.5) / (total + 1))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile(WORD).findall
        for batch in batches:
            found = [list({t for w in set(words(text.lower())) for t in terms_of(w)}) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], ["toxic", "terms"])

    counts = sample.select("toxic", "text").mapInArrow(terms, "toxic int, terms array<string>").select("toxic", F.explode("terms").alias("term"))
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    counts = counts.withColumn("excess", (F.col("bad") - F.col("n") * (bad / total)) / F.sqrt(F.col("n") * (bad / total))).where(F.col("excess") >= EXCESS)
    chosen_terms = [r.term for r in counts.orderBy(F.desc("excess"), "term").limit(VOCABULARY).collect()]
    known = {t: i for i, t in enumerate(chosen_terms)}

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(known)
        for batch in batches:
            found = [[s[2] for s in reader.instances(t)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.list_(pa.int32())))], ["toxic", "bag"])

    found = sample.select("toxic", "text").mapInArrow(bags, "toxic int, bag array<array<int>>").toArrow().combine_chunks()
    bag, sentences = found.column("bag"), pc.list_flatten(found.column("bag"))
    owner = lambda lists: pc.list_parent_indices(lists).to_numpy().astype(np.int64)
    weights, bias, leak = train(owner(bag), owner(sentences), pc.list_flatten(sentences).to_numpy(), found.column("toxic").to_numpy() == 1, len(known))
    return Model(dict(zip(chosen_terms, weights.tolist(), strict=True)), bias, leak)


def judge(text: str | None, model: Model, reader: Reader, weights: np.ndarray) -> tuple[float, list[dict]]:
    """Score of a text, and its offending sentences (``start`` and ``end`` in code points, ``score``)."""
    clean, offending = 1 - model.leak, []
    for start, end, terms in reader.instances(text or ""):
        score = float(1 / (1 + np.exp(-np.clip(weights[terms].sum() + model.bias, -30, 30))))
        clean *= 1 - score
        if score >= OFFENDING:
            offending.append({"start": start, "end": end, "score": score})
    return 1 - clean, offending


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from ``TOXIC`` on) and ``offending`` (sentences). Null and
    empty texts score the leak, repeated rows score alike, and other columns are left out.
    """
    known, weights = {t: i for i, t in enumerate(model.weights)}, np.array(list(model.weights.values()))
    places = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(known)
        for batch in batches:
            found = [judge(text.as_py(), model, reader, weights) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], places)], ["doc_id", "score", "offending"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double, offending array<struct<start:long,end:long,score:double>>")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all ``documents`` by a model that has seen three quarters of the ``labels``; the rest are held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")
