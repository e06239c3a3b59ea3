"""Quality rules: two fixed limits, then robust multivariate outliers within each language and source.

Location and covariance of a group's statistic vectors come from the half of its documents that lies closest
together (minimum covariance determinant, found by concentration steps), so that junk doesn't widen the limits it
is judged by while it is less than half of the group. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import stored

SPACE = r"[\x20\x09-\x0D]+"
#: Fewest words, and the largest share (in percent) of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Share of a group that the estimates rest on, and what makes the covariance of that core of a normal distribution
#: in five dimensions the one of the whole: CORE / P(chi-square with 7 degrees < median of that with 5).
CORE, CONSISTENCY = 0.5, 1.9122
#: The core is stable when no group's volume (as a logarithm) changes by more than this. Volumes only shrink, so that
#: the most steps are hardly ever needed.
STABLE, MOST_STEPS = 0.01, 30
#: Squared Mahalanobis distance from which a document is an outlier: the 99.999 percent quantile of the chi-square
#: distribution with five degrees of freedom. The statistics have longer tails than normal ones.
LIMIT = 30.856
#: Transformed statistics, each with the least standard deviation that it is given.
STATISTICS = {
    "log_words": ("ln(n_words)", 0.5),
    "word_length": ("ln(word_chars / n_words)", 0.04),
    "symbols": ("sqrt(n_symbols / n_words)", 0.12),
    "dup_lines": ("sqrt(n_dup_lines / n_words)", 0.08),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.10),
}
NAMES = list(STATISTICS)


def let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of three words found twice or more in ``words``."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("i")))
    neighbour = lambda w, k: F.get(w, k)["h"]
    again = lambda w: F.array_sort(F.transform(F.filter(w, lambda x, k: F.coalesce(x["h"] == neighbour(w, k - 1), F.lit(False)) | F.coalesce(x["h"] == neighbour(w, k + 1), F.lit(False))), lambda x: x["i"]))
    covered = lambda at: F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")))["n"]
    return F.when(F.size(words) > 3, let(F.array_sort(windows), lambda w: covered(again(w)))).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every text; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", "lang", "source", text.alias("text")).withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return counted.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def moments(rows: DataFrame) -> DataFrame:
    """Mean ``m_i`` of each statistic and the Cholesky factor ``l_i_j`` of their covariance, by group."""
    d = range(len(NAMES))
    spread = lambda i, j: CONSISTENCY * F.covar_pop(NAMES[i], NAMES[j])
    sums = rows.groupBy("lang", "source").agg(
        *(F.avg(NAMES[i]).alias(f"m_{i}") for i in d),
        *(spread(i, j).alias(f"c_{i}_{j}") for i in d for j in d if j < i),
        *(F.greatest(spread(i, i), F.lit(STATISTICS[NAMES[i]][1] ** 2)).alias(f"c_{i}_{i}") for i in d),
    )
    for j in d:
        for i in range(j, len(NAMES)):
            rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), F.col(f"c_{i}_{j}"))
            least = 0.25 * STATISTICS[NAMES[i]][1] ** 2  # keeps a flat direction from having no width
            sums = sums.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(least))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return sums.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(f"m_{i}" for i in d), *(f"l_{i}_{j}" for i in d for j in d if j <= i))


def distances(rows: DataFrame, group: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` of each row from its group's centre."""
    out = rows.join(group, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    for i, name in enumerate(NAMES):
        rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"y_{k}"), range(i), F.col(name) - F.col(f"m_{i}"))
        out = out.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    return out.withColumn("distance", reduce(lambda a, b: a + b, (F.col(f"y_{i}") ** 2 for i in range(len(NAMES))))).select(*rows.columns, "distance")


def robust_groups(rows: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of each group's core: starts at the medians and narrows the core until it is stable."""
    d = range(len(NAMES))
    zero = lambda i, j: F.lit(STATISTICS[NAMES[i]][1] if i == j else 0.0).alias(f"l_{i}_{j}")
    group = rows.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(*(F.percentile_approx(n, 0.5, 1000).alias(f"m_{i}") for i, n in enumerate(NAMES)))
    group = group.select("*", *(zero(i, j) for i in d for j in d if j <= i))
    volume = reduce(lambda a, b: a + b, (F.log(f"l_{i}_{i}") for i in d))
    for _ in range(MOST_STEPS):
        far = stored(distances(rows, group))
        edge = far.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
        core = far.join(edge, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))).where("distance <= edge")
        before, group = group.select(F.struct("_lang", "_source").alias("g"), volume.alias("before")), stored(moments(core))
        after = group.select(F.struct("_lang", "_source").alias("h"), volume.alias("after"))
        if after.join(before, F.col("g").eqNullSafe(F.col("h"))).where(F.abs(F.col("after") - F.col("before")) > STABLE).isEmpty():
            break
    return group


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    ``base_failed`` marks texts that are too short or mostly repeat themselves, null and empty ones among them.
    The others are compared with those of their language and source; null is a group of its own. ``distance`` is
    null for texts that failed. Other columns are left out.
    """
    counts = stored(text_statistics(docs))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    rows = counts.where("NOT base_failed").select("*", *(F.expr(e).alias(n) for n, (e, _) in STATISTICS.items()))
    judged = distances(rows, robust_groups(rows)).drop(*NAMES).unionByName(counts.where("base_failed"), allowMissingColumns=True)
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= LIMIT, F.lit(True)))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return judge(spark.read.parquet(f"{source_dir}/documents.parquet")).select(columns)
