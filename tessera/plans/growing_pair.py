"""A current table and a history table of which the second only grows.

A run finds its changes from three columns of the current table (key, hash, version), so unchanged wide rows take part in no
shuffle. The versions that it closes go to a new folder of the history table, and the current table is written anew. The audit
row names the current table and all history folders in force; it is the commit, so readers see both tables of one run.

All rows of a history folder end just before the time of its run. Rewinding to a time therefore drops the folders of the runs
from that time on and moves their rows that started earlier back to the current table; the other folders stay as they are.
``dw_is_last_version`` depends on later runs, so it is worked out when it is read.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import INITIAL_DATE, minus_one_second, ts_lit
from tessera.operators import checks as Q
from tessera.operators.history import E, HistorySpec, RunContext, assign_surrogate_keys, empty_versions, fingerprint, rewind_versions, version_schema
from tessera.plans import assets
from tessera.plans.loading import HistoryTarget, Interrupted, _buckets, context, rewind_note
from tessera.sources.extracts import LoadRun, schedule
from tessera.sources.warehouse import LoadFailed, Warehouse

CURRENT, HISTORY = "current", "history/"


def history_folders(tables: dict[str, str]) -> dict[int, str]:
    """The history folders that a commit names, by the run that wrote them."""
    return {int(name.removeprefix(HISTORY)): path for name, path in tables.items() if name.startswith(HISTORY)}


def read_folders(wh: Warehouse, folders: list[str], like: DataFrame) -> DataFrame:
    return wh.spark.read.schema(like.schema).parquet(*folders) if folders else like.limit(0)


def find_changes(current: DataFrame, batch: DataFrame, key: str, full: bool) -> DataFrame:
    """What a batch does to each key: ``change`` (New, Update, Skip or Delete) and the version it had.

    The current table grows, so its keys are shuffled in each run and never gathered on the driver for a broadcast.
    """
    live = current.select(key, F.col("dw_hash").alias("_live"), F.col("dw_version").alias("_version")).hint("merge")
    joined = batch.select(key, F.col("dw_hash").alias("_sent"), "_rows", "_n").join(live, key, "full_outer" if full else "left")
    change = F.when(F.col("_sent").isNull(), "Delete").when(F.col("_live").isNull(), "New").when(F.col("_live") != F.col("_sent"), "Update").otherwise("Skip")
    return joined.withColumn("change", change)


def new_versions(batch: DataFrame, changes: DataFrame, history: DataFrame, spec: HistorySpec, ctx: RunContext, after: int, buckets: int) -> DataFrame:
    """The versions that a run opens; a key that returns goes on from its last version."""
    key = spec.mk
    returning = history.select(key, "dw_version").join(changes.filter("change = 'New'").select(key), key, "left_semi").groupBy(key).agg(F.max("dw_version").alias("_closed"))
    opened = batch.join(changes.filter("change IN ('New', 'Update')").select(key, "_version"), key).join(returning, key, "left")
    version = F.coalesce("_version", "_closed", F.lit(0)) + 1
    first = ts_lit(INITIAL_DATE if ctx.mode == "Initial" and spec.initial_backdate else ctx.effective)
    rows = assign_surrogate_keys(opened, spec.sk, [key], after, buckets).withColumns(
        {
            "dw_version": version.cast("int"),
            "dw_start_date": F.when(version == 1, first).otherwise(ts_lit(ctx.effective)),
            "dw_end_date": E(),
            "dw_is_current": F.lit(True),
            "dw_is_deleted": F.lit(False),
            "dw_is_last_version": F.lit(None).cast("boolean"),
            "dw_session_no": F.lit(ctx.session_no),
            "dw_package_name": F.lit(ctx.package_name),
            "dw_update_date": ts_lit(ctx.loaded_at),
            "dw_change": F.lit("New"),
            "dw_in_batch": F.lit(True),
        }
    )
    return rows.select(version_schema(spec, batch.select(*spec.data_columns).schema).fieldNames())


def closed_versions(current: DataFrame, changes: DataFrame, key: str, ctx: RunContext) -> DataFrame:
    """The versions that a run ends, as the history table keeps them."""
    ended = changes.filter("change IN ('Update', 'Delete')").select(key, (F.col("change") == "Delete").alias("_gone"))
    rows = current.join(ended, key).withColumns({"dw_end_date": minus_one_second(ts_lit(ctx.effective)), "dw_is_current": F.lit(False), "dw_is_deleted": F.col("_gone")})
    return rows.select(current.columns)


def apply_growing_run(wh: Warehouse, target: HistoryTarget, run: LoadRun, stop_between: bool = False):
    """Apply one run and commit both tables together; returns the audit row.

    A batch with a NULL key or a key on two rows is recorded as failed and changes nothing, as is one after which a fatal rule
    is broken. With ``stop_between`` the job stops after the history folder is written and before the current table is.
    """
    spec, ctx, key = target.spec, context(run, target.spec), target.spec.mk
    target.before_load([run])
    staged = target.stage(run)
    batch = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(key)))
    batch = fingerprint(batch, spec)
    audit = wh.audit_rows(target.name)
    high = max([r.sk_high or 0 for r in audit] + [0])
    prev = wh.last_commit(target.name)
    current = wh.read(target.name, CURRENT) if prev else empty_versions(wh.spark, spec, staged.schema, ctx)
    folders = history_folders(prev.tables) if prev else {}

    times = {r.run_id: r.effective_at for r in audit}
    dropped = [run_id for run_id in folders if times[run_id] >= ctx.effective]
    if any(r.effective_at >= ctx.effective for r in audit if r.status == "Succeeded"):
        again = rewind_versions(current.unionByName(read_folders(wh, [folders.pop(i) for i in dropped], current)), ctx.effective)
        current = wh.spark.read.parquet(wh.write(again, target.name, f"{run.run_id}-rewound"))
    unknown, rest = current.filter(F.col(spec.sk) == -1), current.filter(F.col(spec.sk) != -1)
    history = read_folders(wh, list(folders.values()), current)

    seen = Observation(f"changes-{uuid.uuid4().hex}")
    found = find_changes(rest, batch, key, ctx.full_like).observe(
        seen,
        F.expr("coalesce(sum(_n), 0)").alias("rows_read"),
        F.expr("count(_rows)").alias("rows"),
        F.expr(f"count_if(_rows IS NOT NULL AND {key} IS NULL)").alias("null_keys"),
        F.expr("count_if(_rows > 1)").alias("clashing"),
        *[F.expr(f"count_if(change = '{c}')").alias(c) for c in ("New", "Update", "Skip", "Delete")],
    )
    changes = wh.spark.read.parquet(wh.write(found.filter("change <> 'Skip'").select(key, "change", "_version"), target.name, f"{run.run_id}-changes"))
    counts = {k: int(v or 0) for k, v in seen.get.items()}
    base = dict(target=target.name, run_id=run.run_id, object_name=run.object_name, load_mode=run.load_mode, effective_at=ctx.effective, session_no=run.session_no, package_name=run.package_name, rows_read=counts["rows_read"])
    if counts["null_keys"] or counts["clashing"]:
        return wh.log(**base, status="Failed", rows_written=0, sk_high=high, checks=[Q.check("null_pk", 0, counts["null_keys"], Q.FATAL), Q.check("clashing_rows", 0, counts["clashing"], Q.FATAL)], message="batch refused: NULL or duplicate keys")

    closed = wh.write(closed_versions(rest, changes, key, ctx), f"{target.name}_history", run.run_id)
    if stop_between:
        raise Interrupted(f"stopped before the current table of run {run.run_id} was written")
    kept = rest.join(changes.select(key), key, "left_anti").select(current.columns)
    state = reduce(DataFrame.unionByName, [unknown, kept, new_versions(batch, changes, history, spec, ctx, high, _buckets(wh))])
    written = Observation(f"current-{uuid.uuid4().hex}")
    path = wh.write(state.observe(written, F.count_if(F.col(spec.sk) == -1).alias("unknown"), F.max(spec.sk).alias("high"), F.count(F.lit(1)).alias("rows")), f"{target.name}_current", run.run_id)
    if counts["Update"] + counts["Delete"]:
        folders[run.run_id] = closed
    current = wh.spark.read.parquet(path)
    touched = current.unionByName(read_folders(wh, list(folders.values()), current)).join(changes.select(key), key, "left_semi")
    rules = Q.collect_counts(Q.version_flags(touched, [key], ctx.effective, days=3).agg(*Q.history_aggregates(3)), wh.spark.read.parquet(closed).agg(F.count(F.lit(1)).alias("closed")))
    live = {k: int(v or 0) for k, v in written.get.items()}
    checks = [
        Q.check("total_quantity", live["rows"] - live["unknown"], rest.count() + counts["New"] - counts["Delete"], Q.FATAL),
        Q.check("closed_rows", counts["Update"] + counts["Delete"], rules["closed"], Q.FATAL),
        Q.check("unknown_member", 1, live["unknown"], Q.WARNING),
        *Q.history_checks_from(rules, severity=target.history_severity),
    ]
    failed = Q.failed_fatal(checks)
    row = wh.log(
        **base,
        status="Failed" if failed else "Succeeded",
        rows_written=0 if failed else counts["rows"],
        new_keys=counts["New"],
        updated=counts["Update"],
        skipped=counts["Skip"],
        deleted=counts["Delete"],
        sk_high=max(high, live["high"]),
        tables={CURRENT: path} | {f"{HISTORY}{i}": folder for i, folder in folders.items()},
        checks=checks,
        message="; ".join(c["check_name"] for c in failed) or rewind_note(wh, target.name, run.run_id, ctx.effective),
    )
    if failed:
        raise LoadFailed(f"{target.name}, run {run.run_id}: {row.message}", checks, row)
    return row


def published_pair(wh: Warehouse, target: HistoryTarget) -> DataFrame:
    """Both tables of the last commit, told apart by ``dw_table``."""
    tables = wh.published(target.name)
    current = wh.spark.read.parquet(tables[CURRENT])
    history = read_folders(wh, list(history_folders(tables).values()), current)
    newest = F.max("dw_version").over(Window.partitionBy(target.spec.mk))
    history = history.withColumns({"dw_table": F.lit("history"), "dw_is_last_version": F.col("dw_version") == newest})
    blank = {c: F.lit(None).cast(current.schema[c].dataType) for c in ("dw_end_date", "dw_is_deleted", "dw_is_last_version")}
    return current.withColumns({"dw_table": F.lit("current"), **blank}).unionByName(history)


def load_growing_pair(wh: Warehouse, target: HistoryTarget, runs: list[LoadRun], stop_between: int | None = None) -> None:
    """Apply the runs that come after the last one in the audit, in order."""
    last = max(wh.processed_runs(target.name), default=0)
    for run in runs:
        if run.run_id > last:
            apply_growing_run(wh, target, run, stop_between=run.run_id == stop_between)


def asset_history_pair_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """The assets by master key as a current table and a growing history table, loaded with a stop on the way.

    The first call stops in the middle of the schedule, after the run's history folder is written and before its current table
    is. It then starts again from the last run in the audit, as a restarted job would.
    """
    wh = Warehouse.for_source(spark, source_dir)
    spec = HistorySpec("asset_history_pair_resume", "asset_sk", assets.KEYS, assets.ATTRIBUTES, mk="asset_mk")
    target = assets.mk_target(spark, source_dir, wh, spec, "pair")
    runs = schedule(spark, source_dir, "Asset")
    if not wh.processed_runs(spec.target):
        try:
            load_growing_pair(wh, target, runs, stop_between=runs[len(runs) // 2].run_id)
        except Interrupted:
            pass
    load_growing_pair(wh, target, runs)
    return published_pair(wh, target).select(*assets.PAIR_COLUMNS)
