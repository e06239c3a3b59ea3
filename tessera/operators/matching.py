"""Matching records of different systems that describe one thing under different keys.

Records are compared on name, site, capacity and commissioning date, all of which may be missing, mistyped or rounded. Each
comparison gives a level of agreement. How much a level says is learned: its share among pairs known to match against its
share among random pairs (the Fellegi-Sunter weights). The sum of the weights gives the probability of a match.

Only pairs that share a block are compared: a combination of characteristics of which a true pair nearly always has one in
common, such as date and site, or site, capacity and the beginning of a word. Blocks are joined on their hash.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ("system_code", "asset_number")
#: Comparisons and how many levels of agreement each has; level 0 is none.
LEVELS = {"name": 4, "site": 2, "capacity": 3, "date": 3}
#: Random pairs per record from which the chance of accidental agreement is learned.
RANDOM_PAIRS = 20
#: Capacities within this ratio share a block.
CAPACITY_STEP = 0.02


def _described(records: DataFrame, side: str) -> DataFrame:
    """The record's key as ``side`` and what is compared, with the pairs of letters in the words of its name."""
    words = F.filter(F.split(F.lower("asset_name"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.length(w) - 1, F.lit(1))), lambda i: F.substring(w, i, F.lit(2)))
    stems = F.array_sort(F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, 3))))
    return records.select(
        F.struct(*KEY).alias(side),
        F.array_distinct(F.flatten(F.transform(words, pairs))).alias("letters"),
        stems.alias("stems"),
        F.col("site_code").alias("site"),
        F.col("capacity").cast("double").alias("capacity"),
        F.col("commissioned_on").alias("date"),
    )


def _blocks(described: DataFrame, side: str, near: bool) -> DataFrame:
    """Hashes of the blocks that a record is in; with ``near`` also those of the neighbouring capacities."""
    step = F.floor(F.log(F.when(F.col("capacity") > 0, F.col("capacity"))) / CAPACITY_STEP)
    steps = F.array(*[step + i for i in ((-1, 0, 1) if near else (0,))])
    block = lambda kind, *parts: F.when(~F.concat(*[p.cast("string") for p in parts]).isNull(), F.xxhash64(F.lit(kind), *parts))
    date, site, stems, name = F.col("date"), F.col("site"), F.col("stems"), F.array_join("stems", " ")
    found = F.concat(
        F.array(block(1, date, site), block(2, site, name)),
        F.transform(stems, lambda s: block(3, date, s)),
        F.flatten(F.transform(steps, lambda c: F.concat(F.array(block(4, date, c), block(5, name, c)), F.transform(stems, lambda s: block(6, site, s, c))))),
    )
    return described.select(side, F.explode(F.array_distinct(F.array_compact(found))).alias("block"))


def _agreement(a: str, b: str) -> dict[str, Column]:
    """The level of each comparison of two described records; NULL where either side has no value."""
    shared = F.size(F.array_intersect(f"{a}.letters", f"{b}.letters"))
    sizes = F.size(f"{a}.letters"), F.size(f"{b}.letters")
    part, all_ = shared / F.least(*sizes), shared / (sizes[0] + sizes[1] - shared)
    name = F.when(F.least(*sizes) > 0, F.when(all_ >= 0.8, 3).when(part >= 0.8, 2).when(part >= 0.5, 1).otherwise(0))
    left, right = F.col(f"{a}.capacity"), F.col(f"{b}.capacity")
    off = F.abs(left - right) / F.greatest(F.abs(left), F.abs(right), F.lit(1.0))
    days = F.abs(F.date_diff(f"{a}.date", f"{b}.date"))
    return {
        "name": name,
        "site": (F.col(f"{a}.site") == F.col(f"{b}.site")).cast("int"),
        "capacity": F.when(off.isNotNull(), F.when(off <= 0.02, 2).when(off <= 0.1, 1).otherwise(0)),
        "date": F.when(days.isNotNull(), F.when(days == 0, 2).when(days <= 45, 1).otherwise(0)),
    }


def _shares(pairs: DataFrame) -> dict[str, list[float]]:
    """The share of each level among pairs, half a pair being added to each so that none is zero."""
    levels = _agreement("a", "b")
    cells = pairs.select(F.inline(F.array(*[F.struct(F.lit(c).alias("comparison"), levels[c].alias("level")) for c in LEVELS])))
    counts = defaultdict(float, {(r.comparison, r.level): r["count"] for r in cells.dropna().groupBy("comparison", "level").count().collect()})
    shares = {}
    for c, n in LEVELS.items():
        total = sum(counts[c, i] + 0.5 for i in range(n))
        shares[c] = [(counts[c, i] + 0.5) / total for i in range(n)]
    return shares


def match_records(left: DataFrame, right: DataFrame, known: DataFrame, least: float = 0.9) -> DataFrame:
    """Pairs of records of different systems that describe one thing with a probability of at least ``least``.

    ``left`` and ``right`` have unique keys (``system_code``, ``asset_number``). ``known`` holds pairs of keys (structs ``left``
    and ``right``) that match; they teach the weights and are returned as they are. Every record of ``right`` gets at most one
    of ``left``, and every record of ``left`` at most one of each system in ``right``: the best for both. Returns ``left``,
    ``right``, ``probability`` and ``known``.
    """
    a, b = _described(left, "left"), _described(right, "right")
    whole_a, whole_b = a.select("left", F.struct(*a.columns[1:]).alias("a")), b.select("right", F.struct(*b.columns[1:]).alias("b"))
    there = known.join(whole_a, "left").join(whole_b, "right").select("left", "right", "a", "b")
    here, others = a.count(), b.count()
    slots = max(1, max(here, others) // RANDOM_PAIRS)
    slot = lambda side: F.pmod(F.xxhash64(side, F.lit(side)), F.lit(slots)).alias("slot")
    random = whole_a.withColumn("slot", slot("left")).join(whole_b.withColumn("slot", slot("right")), "slot").filter("left.system_code <> right.system_code")
    same, chance = _shares(there), _shares(random)

    candidates = _blocks(a, "left", near=True).join(_blocks(b, "right", near=False), "block").filter("left.system_code <> right.system_code").select("left", "right").distinct()
    taken = there.select("left", F.col("right.system_code").alias("system"), "right")
    open_ = candidates.join(taken.select("right"), "right", "left_anti").withColumn("system", F.col("right.system_code")).join(taken.select("left", "system"), ["left", "system"], "left_anti")
    levels = _agreement("a", "b")
    weight = F.lit(-math.log2(max(here, 1)))  # before any comparison, each record is as likely as the others
    for c in LEVELS:
        gains = F.array(*[F.lit(math.log2(m / u)) for m, u in zip(same[c], chance[c], strict=True)])
        weight = weight + F.coalesce(F.get(gains, levels[c]), F.lit(0.0))
    scored = open_.join(whole_a, "left").join(whole_b, "right").select("left", "right", "system", (1 / (1 + F.pow(F.lit(2.0), -weight))).alias("probability"), weight.alias("weight"))
    place = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("weight"), "left", "right"))
    ranked = scored.filter(F.col("probability") >= least).withColumns({"_of_right": place("right"), "_of_left": place("left", "system")})
    found = ranked.filter("_of_right = 1 AND _of_left = 1").select("left", "right", "probability", F.lit(False).alias("known"))
    return there.select("left", "right", F.lit(1.0).alias("probability"), F.lit(True).alias("known")).unionByName(found)
