"""Quality classifier: a document's own evidence, weighed against what its site and path are known for.

A logistic model gives each document log odds from its text alone. Host and path posteriors come from grouped
sums of these over all documents: a host is shrunk towards the corpus and a path towards its host, the more the
fewer documents it has. The document's evidence then updates its path's posterior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import counted, same_text, shingles, slices, stored, text_bytes, word_hashes

#: Most labelled documents that the model is fitted on.
FIT_ROWS = 20_000
#: Documents that a host's, and a path's, prior counts for.
HOST_WEIGHT, PATH_WEIGHT = 50.0, 20.0
#: Byte classes whose shares of a text are features.
BYTE_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>", "!?", ".,;:'\"()-", "\n")
FEATURES = len(BYTE_CLASSES) + 5


def features(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: shares of byte classes, word lengths and repetition."""
    data, at = text_bytes(column)
    kind = np.full(256, len(BYTE_CLASSES), np.int64)
    for i, members in enumerate(BYTE_CLASSES):
        kind[np.frombuffer(members.encode(), np.uint8)] = i
    rows, size = len(column), np.diff(at)
    row = np.repeat(np.arange(rows), size)
    shares = np.bincount(row * (len(BYTE_CLASSES) + 1) + kind[data], minlength=rows * (len(BYTE_CLASSES) + 1)).reshape(rows, -1)
    words, of = word_hashes(data, at)
    count = np.bincount(of, minlength=rows)
    distinct = np.bincount(counted(words, of)[1], minlength=rows)
    pairs, pair_of = shingles(words, of, 2)
    _, pair_of, times = counted(pairs, pair_of)
    repeated = np.bincount(pair_of, times - 1, minlength=rows)
    some = np.maximum(count, 1)
    return np.column_stack((np.sqrt(shares / np.maximum(size, 1)[:, None]), np.log1p(count), size / some / 10, distinct / some / np.power(some, -0.15), np.sqrt(repeated / some)))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression on the features, their squares and a constant, by Newton's method."""
    if not len(y) or y.min() == y.max():
        return np.zeros((3, 2 * FEATURES + 1))  # nothing to learn from: no evidence either way
    x = np.column_stack((x, x**2))
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x = np.column_stack((np.clip((x - mean) / scale, -8, 8), np.ones(len(x))))
    weight = np.zeros(x.shape[1])
    ridge = np.append(np.full(x.shape[1] - 1, penalty), 1e-6)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * weight)
        weight += step
        if np.abs(step).max() < 1e-6:
            break
    return np.array([np.append(mean, 0), np.append(scale, 1), weight])


def log_odds(model: np.ndarray, x: np.ndarray) -> np.ndarray:
    mean, scale, weight = model
    if not scale.any():
        return np.zeros(len(x))
    x = np.column_stack((x, x**2))
    return np.clip(np.column_stack((np.clip((x - mean[:-1]) / scale[:-1], -8, 8), np.ones(len(x)))) @ weight, -12, 12)


def text_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its ``features`` (array of double)."""
    kept = docs.drop("features")
    rest = [c for c in kept.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                x = features(part.column(text))
                values = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, FEATURES, dtype=np.int32)), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), values], [*rest, "features"])

    schema = "".join(f"`{c}` {kept.schema[c].dataType.simpleString()}, " for c in rest)
    return kept.select(*rest, text).mapInArrow(run, f"{schema}features array<double>")


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", fit_rows: int = FIT_ROWS) -> DataFrame:
    """Posterior probability that each document is good, and whether to keep it (0.5 or more).

    ``docs`` has ``doc_id``, ``text`` and the columns ``host`` and ``path``; ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1). The model is fitted on ``fit_rows`` labelled documents at most; everything else covers all
    documents. Returns ``doc_id``, ``text_id`` (stands for the text), ``log_odds``, ``host_rate``, ``path_rate``,
    ``posterior`` and ``kept``, one row for each row of ``docs``. Null and empty texts are scored as texts without
    words; null hosts and paths are groups of their own. Without labels of both kinds every document keeps
    the prior of one half and stays.
    """
    spark = docs.sparkSession
    light = docs.select("doc_id", "text", F.col(host).alias("host"), F.col(path).alias("path"), same_text(F.col("text")).alias("text_id"))
    scored = stored(text_features(light))
    chosen = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = scored.select("doc_id", "features").join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows).toPandas()
    model = fit(np.array(sample["features"].tolist()).reshape(-1, FEATURES), sample["quality"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, FEATURES)
            yield batch.set_column(batch.schema.get_field_index("features"), "log_odds", pa.array(log_odds(model, x)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in scored.schema).replace("`features` array<double>", "`log_odds` double")
    odds = scored.mapInArrow(score, schema).withColumn("p", F.expr("1 / (1 + exp(-log_odds))"))
    paths = odds.groupBy("host", "path").agg(F.sum("p").alias("good"), F.count("*").alias("n"))
    prior = paths.agg(F.coalesce(F.sum("good") / F.sum("n"), F.lit(0.5))).first()[0]
    hosts = paths.groupBy(F.col("host").alias("_host")).agg(((F.sum("good") + HOST_WEIGHT * prior) / (F.sum("n") + HOST_WEIGHT)).alias("host_rate"))
    rates = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).select(
        "_host", F.col("path").alias("_path"), "host_rate", ((F.col("good") + PATH_WEIGHT * F.col("host_rate")) / (F.col("n") + PATH_WEIGHT)).alias("path_rate")
    )
    base = float(np.log(prior / (1 - prior))) if 0 < prior < 1 else 0.0
    joined = odds.join(rates, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
    return joined.select(
        "doc_id", "text_id", "log_odds", "host_rate", "path_rate", F.expr(f"1 / (1 + exp(-(log_odds - {base!r}D + ln(path_rate / (1 - path_rate)))))").alias("posterior")
    ).withColumn("kept", F.col("posterior") >= 0.5)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`classify` keeps, unchanged."""
    kept = classify(docs, labels).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]) & (same_text(docs["text"]) == kept["_text"]), "left_semi")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every document of the ``documents`` table."""
    return classify(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet")).drop("text_id")
