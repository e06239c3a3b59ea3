"""Data-quality checks run before a load is published.

Batch checks compare the source batch with the live target rows of its keys;
history checks look for rule violations in a whole version table. Every check
yields ``(check_name, expected, actual, passed, severity)``; a failed ``fatal``
check stops publication, a ``warning`` is only recorded.

History rules, per key:

* ``current_flag``: rows of keys with more than one current version;
* ``start_date``: versions whose start - 1s is covered by another version that
  does not end exactly then (overlaps fail, gaps pass);
* ``version``: rows of (key, version) groups with more than one row;
* ``deleted_rows``: versions of keys with no current version and none covering
  the load time;
* ``cardinality``: keys with two or more versions overlapping one calendar day
  in the last three days up to the load time.

All of them are window aggregates partitioned by the key, so one shuffle serves
them; the overlap rule uses a range frame ordered by start instead of a self
join, and the daily rule counts, per key, the versions overlapping each of those four days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FATAL = "fatal"
WARNING = "warning"
#: Most rows of a batch for targets that limit them.
QUANTITY_LIMIT = 100_000_000


def check(name: str, expected: int, actual: int, severity: str, passed: bool | None = None) -> dict:
    if passed is None:
        passed = actual == expected
    return {
        "check_name": name,
        "expected": int(expected),
        "actual": int(actual),
        "passed": bool(passed),
        "severity": severity,
    }


def failed_fatal(checks: list[dict]) -> list[dict]:
    return [c for c in checks if c["severity"] == FATAL and not c["passed"]]


def any_null(keys: list[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def profile_frame(staged: DataFrame, keys: list[str]) -> DataFrame:
    """Counts of one batch as a single row: rows read (repeats included),
    distinct rows, rows with a NULL key part and distinct keys (NULL counting
    as a value)."""
    cols = staged.columns
    return (
        staged.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(
            F.sum("_n").alias("rows_read"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(any_null(keys)).alias("null_keys"),
            F.count_distinct(F.struct(*keys)).alias("distinct_keys"),
        )
    )


def as_pairs(single_row: DataFrame) -> DataFrame:
    """A single-row frame of counts as ``(name, value)`` rows."""
    pairs = [x for c in single_row.columns for x in (F.lit(c), F.col(c).cast("long"))]
    return single_row.select(F.explode(F.create_map(*pairs)).alias("name", "value"))


def collect_counts(*frames: DataFrame) -> dict[str, int]:
    """Collect several single-row count frames in one job."""
    union = as_pairs(frames[0])
    for f in frames[1:]:
        union = union.unionByName(as_pairs(f))
    return {r.name: int(r.value or 0) for r in union.collect()}


def batch_rejected(profile: dict) -> bool:
    """A batch with a NULL key part or a key on two different rows is refused."""
    return profile["null_keys"] > 0 or profile["distinct_keys"] < profile["rows"]


def batch_checks(profile: dict, live_of_batch: int, unknown_rows: int | None, row_limit: int | None = None, least: int | None = None) -> list[dict]:
    """Checks of one batch; it is refused for its size only above ``row_limit`` or, without one, below ``least``."""
    s = profile["rows"]
    out = [
        check("total_quantity", s, live_of_batch, FATAL),
        check("quantity_pk", s, profile["distinct_keys"], FATAL),
        check("null_pk", 0, profile["null_keys"], FATAL),
    ]
    if row_limit is not None:
        out.append(check("quantity_limit", row_limit, s, FATAL, passed=s <= row_limit))
    elif least is not None:
        out.append(check("quantity_limit", least, s, FATAL, passed=s >= least))
    if unknown_rows is not None:
        out.append(check("unknown_member", 1, unknown_rows, WARNING))
    return out


def version_flags(versions: DataFrame, keys: list[str], at: _dt.datetime, days: int | None = None, within: list[str] | None = None) -> DataFrame:
    """Add the per-row history flags (one shuffle, windows on the key).

    With ``days`` set, also flag ``cardinality_key`` (the key has two versions
    overlapping one calendar day of the ``days`` days up to ``at``) and
    ``first_of_key`` (one row per key), so keys can be counted in the same pass.
    ``within`` names columns the rows are already partitioned by (a hash of
    the key), so the windows reuse that partitioning instead of a shuffle.
    """
    from tessera.functions.columns import ts_text
    from tessera.functions.hashing import q

    h = f"TIMESTAMP_NTZ '{ts_text(at)}'"
    part = ", ".join([q(c) for c in (within or [])] + [q(k) for k in keys])
    over = f"OVER (PARTITION BY {part})"
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    start_s = f"timestampdiff(SECOND, {epoch}, dw_start_date)"
    end_s = f"timestampdiff(SECOND, {epoch}, dw_end_date)"
    exprs = [
        "*",
        f"sum(CAST(dw_is_current AS INT)) {over} > 1 AS multiple_current",
        f"count(1) OVER (PARTITION BY {part}, dw_version) > 1 AS duplicate_version",
        f"(max(CAST(dw_is_current AS INT)) {over} = 0) AND (max(CASE WHEN dw_start_date <= {h} AND dw_end_date >= {h} THEN 1 ELSE 0 END) {over} = 0) AS deleted_key",
        f"coalesce(max({end_s}) OVER (PARTITION BY {part} ORDER BY {start_s} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > {start_s} - 1, false) AS overlap",
    ]
    if days is not None:
        day0 = f"CAST(to_date({h}) AS TIMESTAMP_NTZ)"
        hits = []
        for i in range(days + 1):
            lo = f"({day0} - INTERVAL {i} DAYS)"
            hi = f"({lo} + INTERVAL 86399 SECONDS)"
            hits.append(f"sum(CASE WHEN dw_start_date <= {hi} AND dw_end_date >= {lo} THEN 1 ELSE 0 END) {over} >= 2")
        exprs.append("(" + " OR ".join(hits) + ") AS cardinality_key")
        exprs.append(f"row_number() OVER (PARTITION BY {part} ORDER BY dw_start_date, dw_version) = 1 AS first_of_key")
    return versions.selectExpr(*exprs)


HISTORY_RULES = ("current_flag", "start_date", "version", "deleted_rows", "cardinality")
FLAG_COLUMNS = ("multiple_current", "duplicate_version", "deleted_key", "overlap", "cardinality_key", "first_of_key")


def history_aggregates(days: int = 3) -> list[Column]:
    """Aggregates over ``version_flags(..., days)`` output, one per rule."""
    return [
        F.count_if("multiple_current").alias("current_flag"),
        F.count_if("overlap").alias("start_date"),
        F.count_if("duplicate_version").alias("version"),
        F.count_if("deleted_key").alias("deleted_rows"),
        F.count_if(F.col("cardinality_key") & F.col("first_of_key")).alias("cardinality"),
    ]


def history_aggregates_no_days() -> list[Column]:
    return history_aggregates()[:4]


def history_counts(versions: DataFrame, keys: list[str], at: _dt.datetime, days: int = 3) -> list[DataFrame]:
    """Single-row frames ``(check_name, actual)`` for the history rules."""
    counts = version_flags(versions, keys, at, days).agg(*history_aggregates(days))
    return [counts.select(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("actual")) for n in HISTORY_RULES]


HISTORY_SEVERITY = {
    "current_flag": FATAL,
    "start_date": FATAL,
    "version": FATAL,
    "deleted_rows": WARNING,
    "cardinality": WARNING,
}


def history_checks_from(values: dict[str, int], names=None, severity=None) -> list[dict]:
    sev = severity or HISTORY_SEVERITY
    return [check(n, 0, values[n], sev[n]) for n in (names or sev) if n in values]
