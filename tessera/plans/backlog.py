"""Catching up: all runs that wait for a version table are applied by one job and committed one by one.

A first job profiles every run's rows, so that refused runs (NULL or conflicting keys, too many rows) can be left out of the
merge. The merge then writes the state after the last run of each branch of the history (see
:mod:`tessera.operators.backlog`). Every run still has its audit row. Its state is the table of its branch, rewound to the
time of the run that came next, so an earlier state needs no copy of its own.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.functions.hashing import q
from tessera.operators import checks as Q
from tessera.operators.backlog import Branch, branches, merge_runs, one_pass
from tessera.operators.history import BUCKETS_PER_TASK, RunContext, fingerprint, split_pair
from tessera.sources.extracts import LoadRun
from tessera.sources.warehouse import Warehouse

#: Most runs that one job applies; the job counts each run's changes by itself.
RUNS_PER_JOB = 40
#: Rules that hold for every earlier state of a table if they hold for its last one.
LASTING_RULES = ("current_flag", "start_date", "version")


def staged_runs(wh: Warehouse, target, runs: list[LoadRun]) -> DataFrame:
    """The distinct staged rows of all runs, tagged ``_run``, and how often each was sent (``_n``)."""
    from tessera.plans.loading import _buckets

    rows = reduce(DataFrame.unionByName, [target.stage(run).withColumn("_run", F.lit(run.run_id)) for run in runs])
    tasks = _buckets(wh, rows.count()) // BUCKETS_PER_TASK
    if tasks > _buckets(wh) // BUCKETS_PER_TASK:  # wide rows of a large backlog, spread over more tasks than usual
        rows = rows.repartition(tasks, *rows.columns)
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))


def profiles(batches: DataFrame, runs: list[LoadRun], keys: list[str]) -> dict[int, dict]:
    """Rows read, distinct rows, NULL keys and distinct keys of every run."""
    per_key = batches.groupBy("_run", *keys).agg(F.sum("_n").alias("sent"), F.count(F.lit(1)).alias("rows"))
    counts = per_key.groupBy("_run").agg(
        F.sum("sent").alias("rows_read"), F.sum("rows").alias("rows"), F.sum(F.when(Q.any_null(keys), F.col("rows")).otherwise(0)).alias("null_keys"), F.count(F.lit(1)).alias("distinct_keys")
    )
    found = {r._run: {k: int(r[k]) for k in ("rows_read", "rows", "null_keys", "distinct_keys")} for r in counts.collect()}
    return {run.run_id: found.get(run.run_id, dict(rows_read=0, rows=0, null_keys=0, distinct_keys=0)) for run in runs}


def observed_merge(state: DataFrame, batches: DataFrame, paths: list[Branch], target, high: int, buckets: int):
    """The merged branches (``dw_branch``) and the observations of what each run changed and of the rules they keep."""
    spec, keys, last = target.spec, list(target.spec.match_keys), len(paths) - 1
    has_unknown = spec.unknown and not spec.sk_from_source
    merged = merge_runs(state.filter(F.col(spec.sk) != -1) if has_unknown else state, batches, paths, spec, high, buckets)
    counts = [F.expr(f"count_if(_branch = {b} AND _place <= 0)").alias(f"old_{b}") for b in range(len(paths))]
    for b, path in enumerate(paths):
        for run in path.runs[path.first_own :]:
            own = f"_run = {run.run_id} AND _own"
            counts += [F.expr(f"count_if({own} AND _change = '{change}')").alias(f"{change}_{run.run_id}") for change in ("New", "Update", "Skip")]
            counts += [F.expr(f"count_if({own} AND _live)").alias(f"live_{run.run_id}"), F.expr(f"count_if(_branch = {b} AND _dies AND _gone_run = {run.run_id})").alias(f"Delete_{run.run_id}")]
    changes, rules = Observation(f"changes-{uuid.uuid4().hex}"), Observation(f"rules-{uuid.uuid4().hex}")
    rows = merged.observe(changes, *counts).filter("_version").drop("_run", "_place", "_own", "_version", "_change", "_live", "_dies", "_gone_run")
    rows = Q.version_flags(rows, keys, paths[-1].runs[-1].effective, days=3, within=["_bucket", "_branch"]).drop("_bucket")
    if has_unknown:
        unknown = state.filter(F.col(spec.sk) == -1).withColumn("_branch", F.explode(F.sequence(F.lit(0), F.lit(last)))).withColumns({c: F.lit(False) for c in Q.FLAG_COLUMNS})
        rows = unknown.select(*rows.columns).unionByName(rows)
    now = F.col("_branch") == last
    rows = rows.withColumns({c: F.col(c) & now for c in ("deleted_key", "cardinality_key")}).observe(
        rules,
        F.expr(f"count_if(_branch = {last} AND {q(spec.sk)} = -1)").alias("unknown_member"),
        F.expr(f"max({q(spec.sk)})").alias("sk_high"),
        *[F.count_if(F.col("_branch") == b).alias(f"rows_{b}") for b in range(len(paths))],
        *Q.history_aggregates(3),
    )
    return rows.drop(*Q.FLAG_COLUMNS).withColumnRenamed("_branch", "dw_branch"), changes, rules


def apply_backlog(wh: Warehouse, target, runs: list[LoadRun]) -> None:
    """Apply ``runs`` in order and append one audit row for each; refused runs change nothing.

    The result is that of applying them one at a time, apart from the values of new surrogate keys. A run whose state breaks a
    fatal history rule would be refused by itself; if the merge finds a broken rule, its runs are therefore applied one at a
    time.
    """
    from tessera.plans.loading import _buckets, apply_run, attempt, context, log_refused, read_state, state_rows

    keys = list(target.spec.match_keys)
    if target.before_load is not None:
        target.before_load(runs)
    batches = fingerprint(staged_runs(wh, target, runs), target.spec)
    profile = profiles(batches, runs, keys)
    for run_id, sent in (target.rows_read(runs) if target.rows_read else {}).items():
        profile[run_id]["rows_read"] = sent
    too_many = lambda run: target.row_limit is not None and run.full_like and profile[run.run_id]["rows"] > target.row_limit
    refused = {r.run_id for r in runs if Q.batch_rejected(profile[r.run_id]) or too_many(r)}
    contexts = {r.run_id: context(r, target.spec) for r in runs}
    waiting = list(runs)

    def refuse() -> None:
        """Log the refused runs that are next; their checks read the state that the runs before them have left."""
        while waiting and waiting[0].run_id in refused:
            log_refused(wh, target, waiting.pop(0), profile)

    refuse()
    for part in one_pass([contexts[r.run_id] for r in runs if r.run_id not in refused], RUNS_PER_JOB):
        paths, ids = branches(part), [r.run_id for r in part]
        state = read_state(wh, target, part[0], batches.select(*target.spec.data_columns).schema)
        high = max([r.sk_high or 0 for r in wh.audit_rows(target.name)] + [0])
        size = len(paths) * state_rows(wh, target.name) + sum(profile[r.run_id]["rows"] for path in paths for r in path.runs)
        rows, changes, rules = observed_merge(state, batches.filter(F.col("_run").isin(ids)).drop("_n"), paths, target, high, _buckets(wh, size))
        folder = wh.new_folder(target.name, f"{ids[0]}-{ids[-1]}")
        pair = target.layout == "pair"
        (split_pair(rows) if pair else rows).write.partitionBy("dw_branch", *["dw_table"] * pair).parquet(folder)
        values = {k: int(v or 0) for k, v in {**changes.get, **rules.get}.items()}
        history = Q.history_checks_from(values, severity=target.history_severity)
        if Q.failed_fatal(history):
            while waiting and waiting[0].run_id <= ids[-1]:
                attempt(apply_run, wh, target, waiting.pop(0))
            refuse()
            continue
        for b in range(len(paths)):
            if not values[f"rows_{b}"]:  # a branch without rows has no folder yet
                (split_pair(state.limit(0)) if pair else state.limit(0)).write.parquet(f"{folder}/dw_branch={b}")
        home = {r.run_id: b for b, path in enumerate(paths) for r in path.runs[path.first_own :]}
        for run_id in ids:
            run = waiting.pop(0)
            log_merged(wh, target, run, contexts[run_id], profile[run_id], paths, home, values, history, high, folder)
            refuse()


def log_merged(wh: Warehouse, target, run: LoadRun, ctx: RunContext, profile: dict, paths: list[Branch], home: dict[int, int], values: dict, history: list[dict], high: int, folder: str) -> None:
    """Commit one run of a merge."""
    from tessera.plans.loading import limits, rewind_note

    path, spec = paths[home[run.run_id]], target.spec
    upto = path.runs[: [r.run_id for r in path.runs].index(run.run_id) + 1]
    last = run.run_id == paths[-1].runs[-1].run_id
    has_unknown = spec.unknown and not spec.sk_from_source
    count = lambda what: values[f"{what}_{run.run_id}"]
    checks = Q.batch_checks(profile, count("live"), values["unknown_member"] if has_unknown else None, *limits(target, ctx))
    wh.log(
        target=target.name,
        run_id=run.run_id,
        object_name=run.object_name,
        load_mode=run.load_mode,
        effective_at=ctx.effective,
        session_no=run.session_no,
        package_name=run.package_name,
        status="Succeeded",
        rows_read=profile["rows_read"],
        rows_written=count("live"),
        new_keys=count("New"),
        updated=count("Update"),
        skipped=count("Skip"),
        deleted=count("Delete"),
        sk_high=max(high, values["sk_high"]),
        state_rows=values[f"old_{home[run.run_id]}"] + has_unknown + sum(values[f"{c}_{r.run_id}"] for r in upto for c in ("New", "Update")),
        tables={target.name: f"{folder}/dw_branch={home[run.run_id]}"},
        rewound_to=path.rewound_to(run.run_id),
        checks=checks + [c for c in history if last or c["check_name"] in LASTING_RULES],
        message=rewind_note(wh, target.name, run.run_id, ctx.effective),
    )
