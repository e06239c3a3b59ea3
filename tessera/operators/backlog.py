"""Many loads of a version table in one pass.

Runs are applied in order, but a run first rewinds the table to its effective time, which discards what later-effective
runs made before it. So the state after a run depends only on the runs that are still in force then, and these have
ascending effective times. :func:`branches` follows them: as long as runs move forward in time there is one branch, and each
run that goes back starts another one from where it goes back to.

On a branch, a key's rows stand in run order. A version starts where a row differs from the one before it or follows a
Full run that left the key out, and ends where the next one starts or such a run deletes it. Windows over the key find all of
this at once, whatever the number of runs, so each extract row passes one shuffle once per branch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import INITIAL_DATE, ts_lit
from tessera.functions.hashing import q
from tessera.operators.history import END_SQL, HistorySpec, RunContext, by_bucket, rewind_versions, version_schema

PLAN = "_run int, _branch int, _place int, _own boolean, _initial boolean, _effective timestamp_ntz, _session string, _package string, _loaded_at timestamp_ntz"
GONE = "_gone_place int, _gone_run int, _gone_at timestamp_ntz"


@dataclass(frozen=True)
class Branch:
    """Runs in force together, with ascending effective times; those from ``first_own`` on are on no earlier branch."""

    runs: tuple[RunContext, ...]
    first_own: int

    def next_full(self, place: int, always_full: bool) -> tuple[int, RunContext] | None:
        """The first run behind ``place`` (counted from 1) that deletes the keys it lacks."""
        return next(((i, r) for i, r in enumerate(self.runs, 1) if i > place and (r.full_like or always_full)), None)

    def rewound_to(self, run_id: int):
        """The time to which the branch's last state must be rewound to stand as it did after a run; ``None`` for its last."""
        at = [r.run_id for r in self.runs].index(run_id) + 1
        return self.runs[at].effective if at < len(self.runs) else None


def branches(runs: list[RunContext]) -> list[Branch]:
    """The branches of accepted runs, given in the order they are applied in."""
    found, active, own = [], (), 0
    for run in runs:
        kept = tuple(r for r in active if r.effective < run.effective)
        if len(kept) < len(active):
            found.append(Branch(active, own))
            own = len(kept)
        active = (*kept, run)
    return [*found, Branch(active, own)]


def one_pass(runs: list[RunContext], most: int) -> list[list[RunContext]]:
    """Cut runs into lists that :func:`merge_runs` can take at once.

    First versions of an Initial run start at the initial date, so no rewind discards them. Such a run opens a list, and
    a run that goes back to its time or before it opens the next one.
    """
    lists: list[list[RunContext]] = []
    for run in runs:
        first = lists[-1][0] if lists else None
        if first is None or run.mode == "Initial" or (first.mode == "Initial" and run.effective <= first.effective) or len(lists[-1]) == most:
            lists.append([])
        lists[-1].append(run)
    return lists


def _gone(branch: Branch, place: int, always_full: bool) -> tuple:
    full = branch.next_full(place, always_full)
    return (full[0], full[1].run_id, full[1].effective) if full else (None, None, None)


def _sources(state: DataFrame, batches: DataFrame, paths: list[Branch], spec: HistorySpec) -> DataFrame:
    """The rows of every branch: the state as rewound by its first run (place 0 if open, else -1) and the runs' rows."""
    spark = batches.sparkSession
    plan = [
        (r.run_id, b, i, i > branch.first_own, r.mode == "Initial" and spec.initial_backdate, r.effective, r.session_no, r.package_name, r.loaded_at, *_gone(branch, i, spec.always_full))
        for b, branch in enumerate(paths)
        for i, r in enumerate(branch.runs, 1)
    ]
    rows = batches.join(F.broadcast(spark.createDataFrame(plan, f"{PLAN}, {GONE}")), "_run")
    older = []
    for b, branch in enumerate(paths):
        place, run, at = _gone(branch, 0, spec.always_full)
        gone = {"_gone_place": F.lit(place).cast("int"), "_gone_run": F.lit(run).cast("int"), "_gone_at": ts_lit(at) if at else F.lit(None).cast("timestamp_ntz")}
        kept = rewind_versions(state, branch.runs[0].effective)
        older.append(kept.withColumns({"_branch": F.lit(b), "_place": F.expr(f"CASE WHEN dw_end_date = {END_SQL} THEN 0 ELSE -1 END"), **gone}))
    return reduce(lambda a, b: a.unionByName(b), older).unionByName(rows, allowMissingColumns=True)


def in_run_order(rows: DataFrame, key: str, print_: str) -> DataFrame:
    """Tell what each row of a key does to the row before it.

    ``key`` is the PARTITION BY clause of the key's windows, which the rows are already shuffled for, and ``print_`` what is
    compared. Rows have a ``_place`` (0: live before all runs, -1: over by then), and the place of the next run that deletes
    the key if it lacks it (``_gone_place``). Adds ``_change``, ``_dies`` (such a run deletes the key next), ``_version`` (the
    row isn't just a repetition), ``_nth`` (new versions of the key so far) and ``_next`` (place, run and time of the next row).
    """
    row = f"OVER ({key} ORDER BY _place)"
    rows = rows.selectExpr("*", f"{print_} AS _print", f"lag(struct(_place, _gone_place, {print_} AS print)) {row} AS _before", f"lead(struct(_place, _run, _effective)) {row} AS _next")
    rows = rows.selectExpr(
        "*",
        """CASE WHEN _place <= 0 THEN 'Carry'
            WHEN _before IS NULL OR _before._place < 0 OR _before._gone_place < _place THEN 'New'
            WHEN NOT (_before.print <=> _print) THEN 'Update' ELSE 'Skip' END AS _change""",
        "_place >= 0 AND _gone_place IS NOT NULL AND (_next IS NULL OR _gone_place < _next._place) AS _dies",
    )
    new = f"sum(CASE WHEN _change IN ('New', 'Update') THEN 1 ELSE 0 END) OVER ({key} ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    return rows.selectExpr("*", "_change <> 'Skip' AS _version", f"{new} AS _nth")


def merge_runs(state: DataFrame, batches: DataFrame, paths: list[Branch], spec: HistorySpec, sk_after: int, buckets: int) -> DataFrame:
    """Apply the runs of ``paths`` to ``state`` (without its Unknown row), all at once.

    ``batches`` holds the runs' distinct staged rows with their ``dw_hash`` and ``_run``; no run has a NULL key or a key
    twice. Returns a row for each old version and each batch row of every branch. Where ``_version`` holds it is a version of
    the state after the branch's last run, with all columns of the table. ``_change`` (New, Update or Skip) tells what a batch
    row did, ``_own`` on which branch it counts, ``_live`` whether its key was live after its run, and ``_gone_run`` with
    ``_dies`` which run deleted a key. New versions have the same surrogate key on every branch.
    """
    keys = ", ".join(q(k) for k in spec.match_keys)
    key = f"PARTITION BY _bucket, _branch, {keys}"
    print_ = f"struct({', '.join(q(c) for c in spec.compared_columns)})" if spec.compare == "value" else "dw_hash"
    rows = by_bucket(_sources(state, batches, paths, spec), list(spec.match_keys), buckets)
    rows = in_run_order(rows, key, print_).selectExpr(
        "*",
        f"coalesce(max(CASE WHEN _place <= 0 THEN dw_version END) OVER ({key}), 0) AS _last_version",
        f"CASE WHEN _place < 0 THEN dw_end_date WHEN _dies THEN _gone_at - INTERVAL 1 SECOND WHEN _next IS NOT NULL THEN _next._effective - INTERVAL 1 SECOND ELSE {END_SQL} END AS _until",
    )
    # the rows of one version follow each other, so the latest of their ends is its own
    rows = rows.selectExpr("*", f"max(struct(_until, _dies)) OVER ({key}, _nth, _place >= 0) AS _end").withColumn("_live", F.expr("_end._until >= _effective"))
    fresh = "_place > 0"
    end = "CASE WHEN _place < 0 THEN dw_end_date ELSE _end._until END"
    made = {
        "dw_version": f"CASE WHEN {fresh} THEN CAST(_last_version + _nth AS INT) ELSE dw_version END",
        "dw_start_date": f"CASE WHEN {fresh} AND _initial AND _last_version + _nth = 1 THEN TIMESTAMP_NTZ '{INITIAL_DATE}' WHEN {fresh} THEN _effective ELSE dw_start_date END",
        "dw_end_date": end,
        "dw_is_current": f"CASE WHEN _place < 0 THEN dw_is_current ELSE ({end}) = {END_SQL} END",
        "dw_is_deleted": "CASE WHEN _place < 0 THEN dw_is_deleted ELSE _end._dies END",
        "dw_session_no": f"CASE WHEN {fresh} THEN _session ELSE dw_session_no END",
        "dw_package_name": f"CASE WHEN {fresh} THEN _package ELSE dw_package_name END",
        "dw_update_date": f"CASE WHEN {fresh} THEN _loaded_at ELSE dw_update_date END",
        "dw_change": "'Carry'",
        "dw_in_batch": "false",
    }
    closed = f"CASE WHEN _version AND ({end}) < {END_SQL} THEN {made['dw_version']} END"
    made["dw_is_last_version"] = f"CASE WHEN ({end}) < {END_SQL} THEN ({made['dw_version']}) = max({closed}) OVER ({key}) END"
    columns = version_schema(spec, batches.select(*spec.data_columns).schema).fieldNames()
    extra = ["_bucket", "_branch", "_run", "_place", "_own", "_version", "_change", "_live", "_dies", "_gone_run"]
    rows = rows.selectExpr(*[f"{made[c]} AS {q(c)}" if c in made else q(c) for c in columns], *extra)
    if spec.sk_from_source:
        return rows
    # a key's version by a run has one number, on whichever branches it is
    number = f"dense_rank() OVER (PARTITION BY _bucket, {fresh} AND _version ORDER BY {keys}, _run)"
    return rows.withColumn(spec.sk, F.expr(f"CASE WHEN {fresh} THEN {int(sk_after)} + ({number} - 1) * {int(buckets)} + _bucket + 1 ELSE {q(spec.sk)} END"))
