"""Applying scheduled runs to a version table, each with its own commit.

A single waiting run is applied as follows; several are merged by one job (see :mod:`tessera.plans.backlog`). For the run the loader stages the run's extract rows, profiles them (one
job), refuses a batch with NULL or conflicting duplicate keys, merges the
distinct rows into the published state, writes the next state to a fresh
folder, checks what it wrote and commits by appending an audit row. A failed
check leaves the previous state published. Runs already in the audit are
skipped, so calling the loader again resumes after the last committed run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import END_OF_TIME, ts_lit
from tessera.operators import checks as Q
from tessera.operators.history import (
    BUCKETS_PER_TASK,
    HistorySpec,
    RunContext,
    empty_versions,
    fingerprint,
    repair_unknown_member,
    split_pair,
)
from tessera.plans.backlog import apply_backlog
from tessera.sources.extracts import LoadRun
from tessera.sources.warehouse import LoadFailed, Warehouse


class Interrupted(RuntimeError):
    """Raised by a load told to stop before its commit (used to test resumes)."""


@dataclass
class HistoryTarget:
    """A version table and how to stage one run's rows for it."""

    spec: HistorySpec
    stage: Callable[[LoadRun], DataFrame]
    layout: str = "single"
    history_severity: dict | None = None
    before_load: Callable[[list[LoadRun]], None] | None = None
    row_limit: int | None = None  # an Initial or Full batch with more rows is refused
    repairs: bool = False  # restore a lost or wrongly claimed Unknown row before each load
    rows_read: Callable[[list[LoadRun]], dict[int, int]] | None = None  # for stages that drop extract rows

    @property
    def name(self) -> str:
        return self.spec.target


def context(run: LoadRun, spec: HistorySpec) -> RunContext:
    eff = run.effective_at.replace(microsecond=0)
    if spec.day_grain:
        eff = _dt.datetime(eff.year, eff.month, eff.day)
    return RunContext(run.run_id, run.load_mode, eff, run.session_no, run.package_name, run.started_at)


#: Rows that one task of a merge takes; larger tables get more tasks instead of larger ones.
ROWS_PER_TASK = 100_000


def _buckets(wh: Warehouse, rows: int = 0) -> int:
    """Hash buckets for a merge of about ``rows`` rows."""
    usual = int(wh.spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return BUCKETS_PER_TASK * max(1, usual, -(-rows // ROWS_PER_TASK))


def state_rows(wh: Warehouse, target: str) -> int:
    """How many rows the published table of a target has, by its audit."""
    prev = wh.last_commit(target)
    return (prev.state_rows or 0) if prev else 0


def read_state(wh: Warehouse, target: HistoryTarget, ctx: RunContext, data_schema, before_run: int | None = None) -> DataFrame:
    prev = wh.last_commit(target.name, before_run)
    if prev is None:
        return empty_versions(wh.spark, target.spec, data_schema, ctx)
    df = wh.read_commit(prev, target.name)
    df = df.drop("dw_table") if "dw_table" in df.columns else df
    return repair_unknown_member(df, target.spec) if target.repairs else df


def write_state(wh: Warehouse, target: HistoryTarget, state: DataFrame, run_id: int) -> str:
    path = wh.new_folder(target.name, run_id)
    if target.layout == "pair":
        split_pair(state).write.partitionBy("dw_table").mode("errorifexists").parquet(path)
    else:
        state.write.mode("errorifexists").parquet(path)
    return path


def state_metrics(state: DataFrame, target: HistoryTarget, ctx: RunContext, with_history: bool, batch_keys: DataFrame | None = None) -> DataFrame:
    """Checks and counts of a state as one row (one scan, one shuffle).

    Live rows of the batch's keys are those the merge marked ``dw_in_batch``;
    for a state the batch was not merged into, ``batch_keys`` is joined.
    """
    spec = target.spec
    keys = list(spec.match_keys)
    live = (F.col("dw_end_date") == ts_lit(END_OF_TIME)) & ~F.col("dw_is_deleted")
    if spec.unknown and not spec.sk_from_source:
        live = live & (F.col(spec.sk) != -1)
    aggs = [
        F.count_if(F.col(spec.sk) == -1).alias("unknown_member"),
        F.max(F.col(spec.sk)).alias("sk_high"),
        F.count(F.lit(1)).alias("state_rows"),
        F.count_if(F.col("dw_change") == "New").alias("new_keys"),
        F.count_if(F.col("dw_change") == "Closed").alias("updated"),
        F.count_if(F.col("dw_change") == "Skip").alias("skipped"),
        F.count_if(F.col("dw_change") == "Delete").alias("deleted"),
    ]
    df = state
    if batch_keys is not None:
        marked = batch_keys.filter(Q.any_null(keys) == F.lit(False)).withColumn("_hit", F.lit(True))
        df = df.drop("dw_in_batch").join(marked, keys, "left").withColumn("dw_in_batch", F.coalesce("_hit", F.lit(False))).drop("_hit")
    aggs.append(F.count_if(live & F.col("dw_in_batch")).alias("live_of_batch"))
    if with_history:
        df = Q.version_flags(df, keys, ctx.effective, days=3)
        aggs += Q.history_aggregates(3)
    return df.agg(*aggs)


def merge_checked(state: DataFrame, staged: DataFrame, target: HistoryTarget, ctx: RunContext, high: int, buckets: int):
    """The next state, with the batch profile and the checks of the new state
    observed while it is written.

    Both observations sit in the final stage of the write (the history-rule
    windows reuse the merge's key-bucket partitioning), so checking costs no
    extra job and no second shuffle, and retried tasks are not counted twice.
    """
    import uuid

    from pyspark.sql import Observation

    from tessera.functions.hashing import q
    from tessera.operators.history import apply_rows, rewind_versions, tag_changes

    spec = target.spec
    keys = list(spec.match_keys)
    batch = fingerprint(staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_n")), spec)
    rewound = rewind_versions(state, ctx.effective)
    has_unknown = spec.unknown and not spec.sk_from_source
    unknown = rewound.filter(F.col(spec.sk) == -1) if has_unknown else None
    rest = rewound.filter(F.col(spec.sk) != -1) if has_unknown else rewound
    full = ctx.full_like or spec.always_full
    tagged = tag_changes(rest, batch, spec, full, buckets)
    over = f"OVER (PARTITION BY _bucket, {', '.join(q(k) for k in keys)})"
    tagged = tagged.withColumn("_batch_rows", F.expr(f"sum(CASE WHEN _src = 1 THEN 1 ELSE 0 END) {over}"))
    nulls = " OR ".join(f"{q(k)} IS NULL" for k in keys)
    profile = Observation(f"profile-{uuid.uuid4().hex}")
    tagged = tagged.observe(
        profile,
        F.expr("coalesce(sum(CASE WHEN _src = 1 THEN _n END), 0)").alias("rows_read"),
        F.expr("count_if(_src = 1)").alias("rows"),
        F.expr(f"count_if(_src = 1 AND ({nulls}))").alias("null_keys"),
        F.expr("CAST(round(coalesce(sum(CASE WHEN _src = 1 THEN 1.0D / _batch_rows END), 0D)) AS BIGINT)").alias("distinct_keys"),
        F.expr("count_if(dw_change = 'New')").alias("new_keys"),
        F.expr("count_if(_src = 0 AND dw_change = 'Closed')").alias("updated"),
        F.expr("count_if(dw_change = 'Skip')").alias("skipped"),
        F.expr("count_if(dw_change = 'Delete')").alias("deleted"),
    )
    rows = Q.version_flags(apply_rows(tagged, spec, ctx, high, buckets), keys, ctx.effective, days=3, within=["_bucket"]).drop("_bucket")
    no_flags = {c: F.lit(False) for c in Q.FLAG_COLUMNS}
    if unknown is not None:
        rows = unknown.withColumns(no_flags).select(*rows.columns).unionByName(rows)
    live = f"dw_end_date = TIMESTAMP_NTZ '{END_OF_TIME}' AND NOT dw_is_deleted" + (f" AND {q(spec.sk)} <> -1" if has_unknown else "")
    written = Observation(f"state-{uuid.uuid4().hex}")
    rows = rows.observe(
        written,
        F.expr(f"count_if({q(spec.sk)} = -1)").alias("unknown_member"),
        F.expr(f"max({q(spec.sk)})").alias("sk_high"),
        F.count(F.lit(1)).alias("state_rows"),
        F.expr(f"count_if({live} AND dw_in_batch)").alias("live_of_batch"),
        *Q.history_aggregates(3),
    )
    return rows.drop(*Q.FLAG_COLUMNS), profile, written


def accepted(row):
    """The audit row of a load that was published; a refused load raises ``LoadFailed``."""
    if row.status == "Failed":
        raise LoadFailed(f"{row.target}, run {row.run_id}: {row.message}", row.checks, row)
    return row


def attempt(load: Callable, *args, **kw):
    """One load of a sequence: its audit row, also when it was refused, so that the next one can follow."""
    try:
        return load(*args, **kw)
    except LoadFailed as refused:
        if refused.row is None:
            raise
        return refused.row


def apply_run(wh: Warehouse, target: HistoryTarget, run: LoadRun, stop_before_commit: bool = False):
    """Apply one run; returns its audit row.

    One job merges the batch, writes the next state to a fresh folder and
    observes the batch profile and the checks. A batch with a NULL key part or
    a key on two different rows is refused. Like a failed fatal check, that is
    recorded, raises ``LoadFailed`` and leaves the previous state published.
    """
    spec = target.spec
    ctx = context(run, spec)
    keys = list(spec.match_keys)
    if target.before_load is not None:
        target.before_load([run])
    staged = target.stage(run)
    state = read_state(wh, target, ctx, staged.schema)
    has_unknown = spec.unknown and not spec.sk_from_source
    base = dict(
        target=target.name,
        run_id=run.run_id,
        object_name=run.object_name,
        load_mode=run.load_mode,
        effective_at=ctx.effective,
        session_no=run.session_no,
        package_name=run.package_name,
    )
    high = max([r.sk_high or 0 for r in wh.audit_rows(target.name)] + [0])
    new_state, profile_obs, state_obs = merge_checked(state, staged, target, ctx, high, _buckets(wh, 2 * state_rows(wh, target.name)))
    path = write_state(wh, target, new_state, run.run_id)
    values = {k: int(v or 0) for k, v in {**profile_obs.get, **state_obs.get}.items()}
    profile = {k: values[k] for k in ("rows_read", "rows", "null_keys", "distinct_keys")}
    base["rows_read"] = target.rows_read([run])[run.run_id] if target.rows_read else profile["rows_read"]
    if Q.batch_rejected(profile):
        return accepted(log_refused(wh, target, run, {run.run_id: profile | {"rows_read": base["rows_read"]}}))
    checks = Q.batch_checks(profile, values["live_of_batch"], values["unknown_member"] if has_unknown else None, *limits(target, ctx))
    checks += Q.history_checks_from(values, severity=target.history_severity)
    if stop_before_commit:
        raise Interrupted(f"stopped before committing run {run.run_id}")
    failed = Q.failed_fatal(checks)
    status = "Failed" if failed else "Succeeded"
    message = "; ".join(f"{c['check_name']} expected {c['expected']} got {c['actual']}" for c in failed) or None
    if not failed:
        message = rewind_note(wh, target.name, run.run_id, ctx.effective)
    row = wh.log(
        **base,
        status=status,
        rows_written=values["live_of_batch"] if not failed else 0,
        new_keys=values["new_keys"],
        updated=values["updated"],
        skipped=values["skipped"],
        deleted=values["deleted"],
        sk_high=max(high, values["sk_high"]),
        state_rows=values["state_rows"],
        tables={target.name: path},
        checks=checks,
        message=message,
    )
    return accepted(row)


def limits(target: HistoryTarget, ctx: RunContext) -> tuple[int | None, int | None]:
    """The most and the least rows that a run may have."""
    return (None, None) if target.row_limit is None else (target.row_limit, None) if ctx.full_like else (None, 0)


def log_refused(wh: Warehouse, target: HistoryTarget, run: LoadRun, profiles: dict[int, dict]):
    """The audit row of a run that changes nothing; its checks compare the batch with the state that stays."""
    spec, ctx, profile = target.spec, context(run, target.spec), profiles[run.run_id]
    staged = target.stage(run)
    state = read_state(wh, target, ctx, staged.schema)
    found = Q.collect_counts(state_metrics(state, target, ctx, with_history=False, batch_keys=staged.select(*spec.match_keys).distinct()))
    checks = Q.batch_checks(profile, found["live_of_batch"], found["unknown_member"] if spec.unknown and not spec.sk_from_source else None, *limits(target, ctx))
    broken = "NULL or duplicate keys" if Q.batch_rejected(profile) else "too many rows"
    return wh.log(
        target=target.name,
        run_id=run.run_id,
        object_name=run.object_name,
        load_mode=run.load_mode,
        effective_at=ctx.effective,
        session_no=run.session_no,
        package_name=run.package_name,
        status="Failed",
        rows_read=profile["rows_read"],
        rows_written=0,
        sk_high=max([r.sk_high or 0 for r in wh.audit_rows(target.name)] + [0]),
        checks=checks,
        message=f"batch refused: {broken}",
    )


def rewind_note(wh: Warehouse, name: str, run_id: int, effective: _dt.datetime) -> str | None:
    """Audit note of a load that rewound the history: the committed runs whose
    versions it discarded, which must be rerun to restore their changes."""
    lost = sorted(
        {r.run_id for r in wh.audit_rows(name) if r.status == "Succeeded" and r.run_id < run_id and r.effective_at is not None and r.effective_at >= effective}
    )
    if not lost:
        return None
    return f"rewound to {effective:%Y-%m-%d %H:%M:%S}; versions of runs {', '.join(map(str, lost))} discarded, rerun them"


def load_runs(wh: Warehouse, target: HistoryTarget, runs: Iterable[LoadRun], until_run: int | None = None, stop_before: int | None = None) -> None:
    """Apply runs in order, resuming after the last one in the audit. A refused run does not stop those after it.

    Several waiting runs are merged by one job. A run older than the last processed one is never re-applied: applying
    it again would rewind the history to its time.
    """
    processed = wh.processed_runs(target.name)
    last = max(processed) if processed else None
    waiting = [r for r in runs if (until_run is None or r.run_id <= until_run) and (last is None or r.run_id > last)]
    stop = next((i for i, r in enumerate(waiting) if r.run_id == stop_before), len(waiting))
    if stop > 1:
        apply_backlog(wh, target, waiting[:stop])
    elif stop == 1:
        attempt(apply_run, wh, target, waiting[0])
    if stop < len(waiting):
        apply_run(wh, target, waiting[stop], stop_before_commit=True)


def ensure_loaded(spark, source_dir: str, target: HistoryTarget, object_name: str, **kw) -> Warehouse:
    """Apply every scheduled run of ``object_name`` not yet in the audit."""
    from tessera.sources.extracts import schedule

    wh = Warehouse.for_source(spark, source_dir)
    load_runs(wh, target, schedule(spark, source_dir, object_name), **kw)
    return wh


def published(wh: Warehouse, target: HistoryTarget, before_run: int | None = None) -> DataFrame:
    """The target's published state; before its first successful load, its
    initial state (only the Unknown row, or empty)."""
    if wh.last_commit(target.name, before_run) is None:
        return initial_state(wh, target)
    df = wh.read(target.name, before_run=before_run)
    return df.drop("dw_table") if "dw_table" in df.columns else df


def initial_state(wh: Warehouse, target: HistoryTarget) -> DataFrame:
    from tessera.sources.extracts import LoadRun

    probe = LoadRun(0, "", "Initial", _dt.datetime(1990, 1, 1), _dt.date(1990, 1, 1), "", _dt.datetime(1990, 1, 1), None, None, None)
    data_schema = target.stage(probe).schema
    return empty_versions(wh.spark, target.spec, data_schema, context(probe, target.spec))
