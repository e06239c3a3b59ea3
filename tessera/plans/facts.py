"""Meter-reading fact, staging jobs and the work-order snapshot fact.

``meter_readings`` is the largest input. Every ``MeterReading`` run is merged
into a fact keyed on ``reading_id`` that replaces corrected readings and keeps
tombstones (see ``tessera.operators.fact``); every merge is checked and
committed like the history loads.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import to_second, ts_lit
from tessera.functions.hashing import row_hash
from tessera.operators import checks as Q
from tessera.operators.fact import fact_after, fact_change_set, merge_fact, merge_fact_runs
from tessera.operators.history import BUCKETS_PER_TASK, RunContext
from tessera.plans.backlog import RUNS_PER_JOB, profiles
from tessera.plans.loading import Interrupted, _buckets, accepted, attempt, state_rows
from tessera.sources.extracts import LoadRun, read_extract_run, read_extract_runs, read_table, require_schema, schedule
from tessera.sources.warehouse import LoadFailed, Warehouse

METER_EXTRACT = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("run_id", T.IntegerType()),
        T.StructField("system_code", T.StringType()),
        T.StructField("asset_number", T.StringType()),
        T.StructField("meter_type", T.StringType()),
        T.StructField("reading_at", T.TimestampNTZType()),
        T.StructField("reading_value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("quality_code", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
KEY = ["reading_id"]
FACT_ATTRIBUTES = ["reading_id", "system_code", "asset_number", "meter_type", "reading_at", "reading_value", "unit", "quality_code"]
FACT = "meter_reading_fact"
FACT_COLUMNS = ["fact_sk", *FACT_ATTRIBUTES, "dw_is_deleted", "dw_session_no"]
SENTINEL = -9999.0


def meter_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return require_schema(read_table(spark, source_dir, "meter_readings"), METER_EXTRACT)


def _empty_fact(spark: SparkSession) -> DataFrame:
    schema = T.StructType(
        [T.StructField("fact_sk", T.LongType())]
        + [f for f in METER_EXTRACT.fields if f.name in FACT_ATTRIBUTES]
        + [
            T.StructField("dw_is_deleted", T.BooleanType()),
            T.StructField("dw_session_no", T.StringType()),
        ]
    )
    by = {f.name: f for f in schema.fields}
    return spark.createDataFrame([], T.StructType([by[c] for c in FACT_COLUMNS]))


def stage_fact_rows(extract: DataFrame, run: LoadRun) -> DataFrame:
    return read_extract_run(extract, run.run_id).select(*FACT_ATTRIBUTES)


def fact_state(wh: Warehouse, before_run: int | None = None, target: str = FACT) -> DataFrame:
    """The fact as the last run (before ``before_run``) left it."""
    prev = wh.last_commit(target, before_run)
    if prev is None:
        return _empty_fact(wh.spark)
    rows = wh.read_commit(prev, target)
    return (fact_after(rows, prev.run_id) if "dw_part" in rows.columns else rows).select(FACT_COLUMNS)


def apply_fact_run(
    wh: Warehouse,
    extract: DataFrame,
    run: LoadRun,
    stop_before_commit: bool = False,
    target: str = FACT,
):
    """Merge one run into the fact, check it and commit; returns the audit row.

    The batch profile and the counts of the new fact are observed while it is
    written, so each run is one job. A refused run is recorded and raises
    ``LoadFailed``.
    """
    ctx = RunContext(run.run_id, run.load_mode, run.effective_at, run.session_no, run.package_name, run.started_at)
    staged = stage_fact_rows(extract, run)
    state = fact_state(wh, target=target)
    high = max([r.sk_high or 0 for r in wh.audit_rows(target)] + [0])
    batch = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_n"))
    profile = Observation(f"profile-{uuid.uuid4().hex}")
    written = Observation(f"state-{uuid.uuid4().hex}")

    def tagged(u):
        u = u.withColumn("_batch_rows", F.expr("sum(CASE WHEN _src = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY _bucket, reading_id)"))
        return u.observe(
            profile,
            F.expr("coalesce(sum(CASE WHEN _src = 1 THEN _n END), 0)").alias("rows_read"),
            F.expr("count_if(_src = 1)").alias("rows"),
            F.expr("count_if(_src = 1 AND reading_id IS NULL)").alias("null_keys"),
            F.expr("CAST(round(coalesce(sum(CASE WHEN _src = 1 THEN 1.0D / _batch_rows END), 0D)) AS BIGINT)").alias("distinct_keys"),
            F.expr("count_if(dw_change = 'New')").alias("new_keys"),
            F.expr("count_if(dw_change = 'Update')").alias("updated"),
            F.expr("count_if(dw_change = 'Skip')").alias("skipped"),
            F.expr("count_if(dw_change = 'Delete')").alias("deleted"),
        )

    def output(df):
        return df.observe(
            written,
            F.expr("count_if(NOT dw_is_deleted AND dw_in_batch)").alias("live_of_batch"),
            F.max("fact_sk").alias("sk_high"),
            F.count(F.lit(1)).alias("state_rows"),
        )

    merged = merge_fact(state, batch, KEY, FACT_ATTRIBUTES, "fact_sk", ctx, high, _buckets(wh, 2 * state_rows(wh, target)), observe_tagged=tagged, observe_output=output)
    path = wh.write(merged, target, run.run_id)
    values = {k: int(v or 0) for k, v in {**profile.get, **written.get}.items()}
    prof = {k: values[k] for k in ("rows_read", "rows", "null_keys", "distinct_keys")}
    base = dict(
        target=target,
        run_id=run.run_id,
        object_name=run.object_name,
        load_mode=run.load_mode,
        effective_at=run.effective_at,
        session_no=run.session_no,
        package_name=run.package_name,
        rows_read=prof["rows_read"],
    )
    if Q.batch_rejected(prof):
        keys = staged.select(*KEY).filter(F.col("reading_id").isNotNull()).distinct()
        before = state.filter(~F.col("dw_is_deleted")).join(keys, KEY, "left_semi").count()
        checks = Q.batch_checks(prof, before, None)
        return accepted(wh.log(**base, status="Failed", rows_written=0, sk_high=high, checks=checks, message="batch refused: NULL or duplicate keys"))
    checks = Q.batch_checks(prof, values["live_of_batch"], None)
    if stop_before_commit:
        raise Interrupted(f"stopped before committing run {run.run_id}")
    failed = Q.failed_fatal(checks)
    row = wh.log(
        **base,
        status="Failed" if failed else "Succeeded",
        rows_written=0 if failed else values["live_of_batch"],
        new_keys=values["new_keys"],
        updated=values["updated"],
        skipped=values["skipped"],
        deleted=values["deleted"],
        sk_high=max(high, values["sk_high"]),
        state_rows=values["state_rows"],
        tables={target: path},
        checks=checks,
        message="; ".join(c["check_name"] for c in failed) or None,
    )
    return accepted(row)


def row_profiles(wh: Warehouse, rows: DataFrame, runs: list[LoadRun]) -> dict[int, dict]:
    """What :func:`tessera.plans.backlog.profiles` tells of every run, from extract rows with ``_run``.

    Rows of one run and key are compared by a hash, so whole rows take part in no shuffle, and larger extracts get more tasks.
    """
    columns = [c for c in rows.columns if c not in ("_run", *KEY)]
    # a NULL leaves the hash as it is, so the places of NULLs are hashed too
    print_ = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    prints = rows.select("_run", *KEY, print_.alias("_print")).repartition(_buckets(wh, rows.count()) // BUCKETS_PER_TASK, *KEY)
    return profiles(prints.groupBy("_run", *KEY, "_print").agg(F.count(F.lit(1)).alias("_n")), runs, KEY)


def apply_fact_backlog(wh: Warehouse, extract: DataFrame, runs: list[LoadRun], target: str = FACT) -> None:
    """Apply several runs to the fact by one job, each with its own audit row; refused runs change nothing.

    The job writes the fact after the last run and, beside it, the rows replaced on the way. The state after an earlier run
    is read from both.
    """
    rows = read_extract_runs(extract, runs).select(F.col("run_id").alias("_run"), *FACT_ATTRIBUTES)
    profile = row_profiles(wh, rows, runs)
    good = [r for r in runs if not Q.batch_rejected(profile[r.run_id])]
    contexts = [RunContext(r.run_id, r.load_mode, r.effective_at, r.session_no, r.package_name, r.started_at) for r in good]
    high = max([r.sk_high or 0 for r in wh.audit_rows(target)] + [0])
    state = fact_state(wh, target=target)
    changes, written = Observation(f"changes-{uuid.uuid4().hex}"), Observation(f"state-{uuid.uuid4().hex}")
    counts = [F.expr("count_if(_place <= 0)").alias("old")]
    for r in good:
        counts += [F.expr(f"count_if(_run = {r.run_id} AND _change = '{c}')").alias(f"{c}_{r.run_id}") for c in ("New", "Update", "Skip")]
        counts.append(F.expr(f"count_if(_dies AND _gone_run = {r.run_id})").alias(f"Delete_{r.run_id}"))
    values = {}
    if good:
        kept = rows.filter(F.col("_run").isin([r.run_id for r in good]))
        size = state_rows(wh, target) + sum(p["rows_read"] for p in profile.values())
        merged = merge_fact_runs(state, kept, contexts, KEY, FACT_ATTRIBUTES, FACT_ATTRIBUTES, "fact_sk", high, _buckets(wh, size), lambda df: df.observe(changes, *counts))
        final = F.col("dw_part") == "fact"
        live_keys = F.count_if(final & ~F.col("dw_is_deleted"))
        folder = wh.new_folder(target, f"{good[0].run_id}-{good[-1].run_id}")
        merged.observe(written, F.max("fact_sk").alias("sk_high"), F.count_if(final).alias("rows"), live_keys.alias("live")).write.partitionBy("dw_part").parquet(folder)
        values = {k: int(v or 0) for k, v in {**changes.get, **written.get}.items()}
    # live rows after all runs: those before, and what each run adds or deletes; the written fact must agree
    live = state.filter(~F.col("dw_is_deleted")).count() if good else 0
    expected = live + sum(values[f"New_{r.run_id}"] - values[f"Delete_{r.run_id}"] for r in good)
    total = values.get("old", 0)
    for run in runs:
        prof = profile[run.run_id]
        base = dict(
            target=target, run_id=run.run_id, object_name=run.object_name, load_mode=run.load_mode, effective_at=run.effective_at, session_no=run.session_no, package_name=run.package_name, rows_read=prof["rows_read"]
        )
        if run not in good:
            keys = stage_fact_rows(extract, run).select(*KEY).distinct()
            before = fact_state(wh, target=target).filter(~F.col("dw_is_deleted")).join(keys, KEY, "left_semi").count()
            wh.log(**base, status="Failed", rows_written=0, sk_high=high, checks=Q.batch_checks(prof, before, None), message="batch refused: NULL or duplicate keys")
            continue
        count = lambda what, run=run: values[f"{what}_{run.run_id}"]
        written_rows = count("New") + count("Update") + count("Skip")
        checks = [*Q.batch_checks(prof, written_rows, None), Q.check("live_rows", expected, values["live"], Q.FATAL)]
        failed = Q.failed_fatal(checks)
        total += count("New")
        last = run is good[-1]
        wh.log(
            **base,
            status="Failed" if failed else "Succeeded",
            rows_written=0 if failed else written_rows,
            new_keys=count("New"),
            updated=count("Update"),
            skipped=count("Skip"),
            deleted=count("Delete"),
            sk_high=max(high, values["sk_high"]),
            state_rows=total,
            tables={target: f"{folder}/dw_part=fact" if last and values["rows"] else folder},
            checks=checks,
            message="; ".join(c["check_name"] for c in failed) or None,
        )


def load_fact(spark: SparkSession, source_dir: str, runs=None, until_run: int | None = None, target: str = FACT) -> Warehouse:
    """Apply every meter run not yet in the audit, in run order; several waiting runs are merged by one job."""
    wh = Warehouse.for_source(spark, source_dir)
    extract = meter_extract(spark, source_dir)
    last = max(wh.processed_runs(target), default=None)
    runs = runs if runs is not None else schedule(spark, source_dir, "MeterReading")
    waiting = [r for r in runs if (until_run is None or r.run_id <= until_run) and (last is None or r.run_id > last)]
    for i in range(0, len(waiting), RUNS_PER_JOB):
        part = waiting[i : i + RUNS_PER_JOB]
        if len(part) == 1:
            attempt(apply_fact_run, wh, extract, part[0], target=target)
        else:
            apply_fact_backlog(wh, extract, part, target)
    return wh


def fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = load_fact(spark, source_dir)
    return fact_state(wh)


def meter_reading_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """All fact rows: live readings and tombstones."""
    return fact_rows(spark, source_dir).select(*FACT_COLUMNS)


def live_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live energy readings with a usable value (not NULL, not the -9999 sentinel)."""
    f = fact_rows(spark, source_dir)
    return f.filter(~F.col("dw_is_deleted") & (F.col("meter_type") == "ENERGY") & F.col("reading_value").isNotNull() & (F.col("reading_value") != SENTINEL))


def first_run(spark: SparkSession, source_dir: str, object_name: str, effective: _dt.datetime) -> LoadRun:
    for run in schedule(spark, source_dir, object_name):
        if run.effective_at == effective:
            return run
    raise LookupError(f"no {object_name} run effective {effective}")


STAGE_AUDIT = ["dw_session_no", "dw_package_name", "dw_load_date"]


def stage_extract(spark: SparkSession, wh: Warehouse, extract: DataFrame, run: LoadRun, declared: T.StructType, table: str) -> DataFrame:
    """Check an extract against its declared schema, stamp audit columns and
    publish it as the new content of a stage table (the old one stays until
    the new one is written)."""
    rows = read_extract_run(require_schema(extract, declared), run.run_id).drop("run_id")
    rows = rows.withColumns(
        {"dw_session_no": F.lit(run.session_no), "dw_package_name": F.lit(run.package_name), "dw_load_date": ts_lit(run.started_at)}
    )
    path = wh.write(rows, table, run.run_id)
    wh.log(target=table, run_id=run.run_id, object_name=run.object_name, load_mode=run.load_mode, effective_at=run.effective_at, session_no=run.session_no, package_name=run.package_name, status="Succeeded", tables={table: path})
    return wh.read(table)


def stage_meter_extract(spark: SparkSession, source_dir: str, effective: _dt.datetime = _dt.datetime(2024, 3, 24)) -> DataFrame:
    """Stage one dated meter-reading extract with audit columns."""
    wh = Warehouse.for_source(spark, source_dir)
    run = first_run(spark, source_dir, "MeterReading", effective)
    return stage_extract(spark, wh, read_table(spark, source_dir, "meter_readings"), run, METER_EXTRACT, "meter_stage")


# Columns the meter extract declares NOT NULL, in the order they are checked.
METER_NOT_NULL = ["reading_id", "system_code", "asset_number", "meter_type", "reading_at", "unit", "received_at"]


def meter_extract_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the meter extract into rows that pass the NOT NULL rules and
    quarantined rows naming the first failing column; both are written in
    one pass and quarantined rows never fail a run."""
    wh = Warehouse.for_source(spark, source_dir)
    rows = meter_extract(spark, source_dir)
    failed = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in METER_NOT_NULL])
    tagged = rows.withColumn("failed_column", failed).withColumn("quarantined", F.col("failed_column").isNotNull())
    path = wh.new_folder("meter_validation", "all")
    tagged.write.partitionBy("quarantined").mode("errorifexists").parquet(path)
    wh.log(target="meter_validation", run_id=0, status="Succeeded", tables={"meter_stage_valid": f"{path}/quarantined=false", "meter_quarantine": f"{path}/quarantined=true"})
    quarantine = spark.read.schema(tagged.schema).parquet(path).filter(F.col("quarantined"))
    return quarantine.select("run_id", "reading_id", "failed_column")


def meter_file_to_fact(spark: SparkSession, source_dir: str, effective: _dt.datetime = _dt.datetime(2024, 3, 24)) -> DataFrame:
    """Daily job for one dated meter file: stage it, classify it against the
    fact of the earlier runs, merge, check and publish (the merge is the
    fact load of that run). Returns the change set."""
    wh = Warehouse.for_source(spark, source_dir)
    run = first_run(spark, source_dir, "MeterReading", effective)
    stage_meter_extract(spark, source_dir, effective)
    load_fact(spark, source_dir, until_run=run.run_id)
    hashed = lambda rows: rows.withColumn("dw_hash", row_hash(rows, FACT_ATTRIBUTES))
    staged = stage_fact_rows(meter_extract(spark, source_dir), run).distinct()
    return fact_change_set(hashed(fact_state(wh, before_run=run.run_id)), hashed(staged), KEY, run.full_like)


def late_reading_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, late rows and corrections of every meter run.

    A row is late when its reading time is before the effective time of the
    latest earlier-executed run with an earlier effective time, i.e. the
    window it belongs to had already been loaded.
    """
    from pyspark.sql import Window

    runs = read_table(spark, source_dir, "load_runs").filter(F.col("object_name") == "MeterReading").select("run_id", "effective_at")
    w = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = runs.withColumn("_prev", F.collect_list(F.struct("run_id", "effective_at")).over(w))
    prior = prior.withColumn(
        "p", F.aggregate(F.filter("_prev", lambda x: x["effective_at"] < F.col("effective_at")), F.lit(None).cast("timestamp_ntz"), lambda acc, x: F.coalesce(F.greatest(acc, x["effective_at"]), x["effective_at"]))
    ).select("run_id", "p")
    readings = meter_extract(spark, source_dir).select("run_id", "reading_at", "quality_code", F.lit(1).alias("_row"))
    joined = readings.join(F.broadcast(prior), "run_id", "right")
    return joined.groupBy("run_id").agg(
        F.count("_row").alias("rows"),
        F.count_if(F.col("reading_at") < F.col("p")).alias("late_rows"),
        F.count_if(F.col("quality_code") == "C").alias("corrections"),
    )


def meter_readings_asset_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every meter reading with the asset version valid at its reading time."""
    from tessera.operators.lookup import lookup_as_of
    from tessera.plans.assets import master_versions

    readings = meter_extract(spark, source_dir).select("reading_id", "run_id", "reading_at", "system_code", "asset_number").withColumn("_t", to_second(F.col("reading_at")))
    assets = master_versions(spark, source_dir).filter(F.col("asset_sk") != -1)
    out = lookup_as_of(readings, assets, ["system_code", "asset_number"], "_t", {"dw_version": "asset_version", "site_code": "site_code"})
    return out.select("reading_id", "run_id", "reading_at", "asset_version", "site_code")


def meter_monthly_energy_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly energy per site; each live reading takes its asset's site at
    reading time (NULL when no asset version matches)."""
    from tessera.operators.lookup import lookup_as_of
    from tessera.plans.assets import master_versions

    energy = live_energy(spark, source_dir).withColumn("_t", to_second(F.col("reading_at")))
    assets = master_versions(spark, source_dir).filter(F.col("asset_sk") != -1)
    sited = lookup_as_of(energy, assets, ["system_code", "asset_number"], "_t", {"site_code": "site_code"})
    return sited.groupBy("site_code", F.trunc("reading_at", "month").alias("month")).agg(
        F.sum("reading_value").alias("energy_kwh"), F.count(F.lit(1)).alias("readings")
    )


def approx_reading_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 95th percentile of live readings per meter type and unit,
    from a mergeable sketch (relative rank error 1/10000)."""
    f = fact_rows(spark, source_dir)
    usable = f.filter(~F.col("dw_is_deleted") & F.col("reading_value").isNotNull() & (F.col("reading_value") != SENTINEL))
    q = F.percentile_approx("reading_value", [0.5, 0.95], 10000)
    return usable.groupBy("meter_type", "unit").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "meter_type", "unit", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


# work-order snapshot fact ------------------------------------------------------------------------

WO_FACT = "work_order_fact"


def rebuild_snapshot_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the work-order fact from the latest Full or Initial extract.

    The new fact is written beside the published one; it replaces it only if
    no key is NULL or on two rows. Else the attempt is recorded as failed, the
    old fact stays and ``LoadFailed`` is raised. Returns the published fact.
    """
    from tessera.plans.work_orders import WORK_ORDER_EXTRACT

    wh = Warehouse.for_source(spark, source_dir)
    runs = [r for r in schedule(spark, source_dir, "WorkOrder") if r.full_like]
    run = runs[-1]
    prev = wh.last_commit(WO_FACT)
    if prev is None or prev.run_id != run.run_id:
        extract = require_schema(read_table(spark, source_dir, "work_orders"), WORK_ORDER_EXTRACT)
        rows = read_extract_run(extract, run.run_id).drop("run_id").distinct().withColumn("dw_session_no", F.lit(run.session_no))
        path = wh.write(rows, WO_FACT, run.run_id)
        new = spark.read.parquet(path)
        keys = ["system_code", "work_order_no"]
        v = Q.collect_counts(new.agg(F.count(F.lit(1)).alias("rows"), F.count_if(Q.any_null(keys)).alias("null_keys"), F.count_distinct(F.struct(*keys)).alias("distinct_keys")))
        checks = [
            Q.check("null_pk", 0, v["null_keys"], Q.FATAL),
            Q.check("quantity_pk", v["rows"], v["distinct_keys"], Q.FATAL),
        ]
        failed = Q.failed_fatal(checks)
        wh.log(target=WO_FACT, run_id=run.run_id, object_name=run.object_name, load_mode=run.load_mode, effective_at=run.effective_at, session_no=run.session_no, package_name=run.package_name, status="Failed" if failed else "Succeeded", rows_read=v["rows"], rows_written=0 if failed else v["rows"], tables={WO_FACT: path}, checks=checks)
        if failed:
            raise LoadFailed("work-order fact refused: NULL or duplicate keys", checks)
    return wh.read(WO_FACT)
