"""A meter fact that is fed one run at a time, without being written anew for each.

A run is checked and committed by itself: its distinct rows go to a folder of their own, which the audit row names beside the
fact. The runs that wait there are merged into the fact together, once they hold several times as many rows as it has, and
when the feed has caught up. So the work of many runs grows with their rows, not with the rows times the runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.operators import checks as Q
from tessera.operators.fact import merge_fact_runs
from tessera.operators.history import RunContext
from tessera.plans.facts import FACT_ATTRIBUTES, KEY, fact_state, stage_fact_rows
from tessera.plans.loading import _buckets, accepted
from tessera.sources.extracts import LoadRun
from tessera.sources.warehouse import LoadFailed, Warehouse

WAITING = "run "
#: Waiting runs are merged when they have this many times the rows of the fact.
MERGE_AT = 3

#: Makes further tables from the merged rows (with ``dw_from_run`` and ``dw_to_run``) and the last merged run.
Derive = Callable[[DataFrame, int], dict[str, DataFrame]]


def waiting_runs(wh: Warehouse, target: str) -> dict[int, str]:
    """The runs that are committed but not merged yet, with their folders."""
    return {int(name.removeprefix(WAITING)): path for name, path in (wh.published(target) or {}).items() if name.startswith(WAITING)}


def take_run(wh: Warehouse, extract: DataFrame, run: LoadRun, target: str, derive: Derive | None = None):
    """Commit one run; returns its audit row. A run with NULL or conflicting keys is recorded and raises ``LoadFailed``."""
    rows = stage_fact_rows(extract, run)
    # copies of a row and rows with the same key meet in one shuffle
    batch = rows.repartition(*KEY).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*KEY)))
    seen = Observation(f"run-{uuid.uuid4().hex}")
    batch = batch.observe(
        seen,
        F.expr("coalesce(sum(_n), 0)").alias("rows_read"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(Q.any_null(KEY)).alias("null_keys"),
        F.expr("CAST(round(coalesce(sum(1.0D / _rows), 0D)) AS BIGINT)").alias("distinct_keys"),
    )
    path = wh.write(batch.drop("_n", "_rows").withColumn("_run", F.lit(run.run_id)), f"{target}_runs", run.run_id)
    profile = {k: int(v or 0) for k, v in seen.get.items()}
    prev, audit = wh.last_commit(target), wh.audit_rows(target)
    base = dict(target=target, run_id=run.run_id, object_name=run.object_name, load_mode=run.load_mode, effective_at=run.effective_at, session_no=run.session_no, package_name=run.package_name, rows_read=profile["rows_read"])
    checks = Q.batch_checks(profile, profile["rows"], None)
    if Q.batch_rejected(profile):
        return accepted(wh.log(**base, status="Failed", rows_written=0, sk_high=max([r.sk_high or 0 for r in audit] + [0]), checks=checks, message="batch refused: NULL or duplicate keys"))
    there = waiting_runs(wh, target)
    size = profile["rows"] + sum(r.rows_written for r in audit if r.run_id in there)
    if prev is not None and size < MERGE_AT * prev.state_rows:
        return wh.log(**base, status="Succeeded", rows_written=profile["rows"], sk_high=prev.sk_high, state_rows=prev.state_rows, tables=dict(prev.tables) | {f"{WAITING}{run.run_id}": path}, checks=checks)
    contexts = [_context(r) for r in audit if r.run_id in there] + [RunContext(run.run_id, run.load_mode, run.effective_at, run.session_no, run.package_name, run.started_at)]
    merged = _merge(wh, target, contexts, [*there.values(), path], size, derive)
    return wh.log(**base, status="Succeeded", rows_written=profile["rows"], **merged | {"checks": checks + merged["checks"]})


def merge_waiting(wh: Warehouse, target: str, derive: Derive | None = None) -> None:
    """Merge the runs that wait, so that the fact is that of all committed runs."""
    there = waiting_runs(wh, target)
    if there:
        rows = [r for r in wh.audit_rows(target) if r.run_id in there]
        merged = _merge(wh, target, [_context(r) for r in rows], list(there.values()), sum(r.rows_written for r in rows), derive)
        wh.log(target=target, run_id=rows[-1].run_id, object_name=rows[-1].object_name, effective_at=rows[-1].effective_at, status="Succeeded", rows_written=0, message=f"merged {len(rows)} runs", **merged)


def _context(row) -> RunContext:
    return RunContext(row.run_id, row.load_mode, row.effective_at, row.session_no, row.package_name, None)


def _merge(wh: Warehouse, target: str, runs: list[RunContext], folders: list[str], size: int, derive: Derive | None) -> dict:
    """Write the fact after ``runs`` and the tables derived from it; returns what the audit row says about them."""
    prev = wh.last_commit(target)
    high, old = (prev.sk_high or 0, prev.state_rows) if prev else (0, 0)
    changes, written = Observation(f"changes-{uuid.uuid4().hex}"), Observation(f"state-{uuid.uuid4().hex}")
    counts = {"live": "_place = 0", "new": "_change = 'New'", "gone": "_dies"}
    observe = lambda df: df.observe(changes, *[F.expr(f"count_if({test})").alias(name) for name, test in counts.items()])
    merged = merge_fact_runs(fact_state(wh, target=target), wh.spark.read.parquet(*folders), runs, KEY, FACT_ATTRIBUTES, FACT_ATTRIBUTES, "fact_sk", high, _buckets(wh, old + size), observe)
    final = F.col("dw_part") == "fact"
    path = wh.write(merged.observe(written, F.max("fact_sk").alias("high"), F.count_if(final).alias("rows"), F.count_if(final & ~F.col("dw_is_deleted")).alias("now")), target, runs[-1].run_id)
    found = {k: int(v or 0) for k, v in {**changes.get, **written.get}.items()}
    checks = [Q.check("live_rows", found["live"] + found["new"] - found["gone"], found["now"], Q.FATAL)]
    if Q.failed_fatal(checks):
        raise LoadFailed(f"{target}: readings lost or repeated", checks)
    tables = {target: path}
    if derive is not None:
        tables |= {name: wh.write(df, name, runs[-1].run_id) for name, df in derive(wh.spark.read.parquet(path), runs[-1].run_id).items()}
    return dict(sk_high=max(high, found["high"]), state_rows=found["rows"], tables=tables, checks=checks)
