"""Asset master data: SCD2 loads of the asset extract and reports on them.

Every asset run (``load_runs.object_name = 'Asset'``) is applied in run order
to a version table keyed on ``(system_code, asset_number)``, compared exactly
(case and blanks matter). Variants:

* ``asset_master_history``: the master version table with an Unknown row;
  capacity rounded half up to four decimals so float noise is not a change;
* ``asset_datastore``: a data-store copy with capacity cut to whole numbers and
  no Unknown row;
* ``asset_dimension``: a mart dimension with unrounded capacity, reserved key
  -1 and rows keyed NULL or '-1' dropped before the checks;
* ``asset_master_key_history`` / ``asset_master_key_pair``: keyed on a master
  key from the registry, as one table or as a current + history pair.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import END_OF_TIME, ts_lit
from tessera.operators.checks import FATAL, QUANTITY_LIMIT, WARNING
from tessera.operators.history import HistorySpec, change_set, rewind_versions, tag_changes, fingerprint
from tessera.operators.keys import resolve_master_keys
from tessera.plans import registry as R
from tessera.plans.loading import HistoryTarget, context, load_runs, published, read_state
from tessera.sources.extracts import read_extract_run, read_extract_runs, read_table, require_schema, schedule
from tessera.sources.warehouse import Warehouse

ASSET_EXTRACT = T.StructType(
    [
        T.StructField("run_id", T.IntegerType()),
        T.StructField("system_code", T.StringType()),
        T.StructField("asset_number", T.StringType()),
        T.StructField("asset_name", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("parent_asset_number", T.StringType()),
        T.StructField("capacity", T.DoubleType()),
        T.StructField("purchase_cost", T.DecimalType(18, 2)),
        T.StructField("commissioned_on", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("row_guid", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

KEYS = ("system_code", "asset_number")
ATTRIBUTES = (
    "asset_name",
    "asset_class",
    "site_code",
    "parent_asset_number",
    "capacity",
    "purchase_cost",
    "commissioned_on",
    "is_active",
    "row_guid",
)
VALIDITY = ("dw_version", "dw_start_date", "dw_end_date", "dw_is_current", "dw_is_deleted")
MASTER_COLUMNS = ("asset_sk",) + KEYS + ATTRIBUTES + VALIDITY

MASTER = HistorySpec("asset_master_history", "asset_sk", KEYS, ATTRIBUTES)
DATASTORE = HistorySpec(
    "asset_datastore",
    "ds_sk",
    KEYS,
    tuple(a for a in ATTRIBUTES if a != "capacity") + ("capacity",),
    unknown=False,
)
DIMENSION = HistorySpec("asset_dimension", "asset_key", KEYS, ATTRIBUTES, unknown_decimal=-1)
MK_HISTORY = HistorySpec("asset_master_key_history", "asset_sk", KEYS, ATTRIBUTES, mk="asset_mk")
MK_PAIR = HistorySpec("asset_master_key_pair", "asset_sk", KEYS, ATTRIBUTES, mk="asset_mk")

# Same-day churn and deleted keys are reported, not fatal.
HISTORY_SEVERITY = {"current_flag": FATAL, "start_date": FATAL, "version": FATAL, "deleted_rows": WARNING, "cardinality": WARNING}


def asset_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return require_schema(read_table(spark, source_dir, "asset_snapshots"), ASSET_EXTRACT)


def _stage(extract: DataFrame, capacity: str | None, drop_reserved: bool = False):
    def stage(run):
        rows = read_extract_run(extract, run.run_id)
        if drop_reserved:
            rows = rows.filter(F.col("asset_number").isNotNull() & (F.col("asset_number") != "-1"))
        cap = F.col("capacity").cast(capacity) if capacity else F.col("capacity")
        return rows.select(*KEYS, *[cap.alias(c) if c == "capacity" else F.col(c) for c in ATTRIBUTES])

    return stage


def master_target(spark: SparkSession, source_dir: str) -> HistoryTarget:
    return HistoryTarget(MASTER, _stage(asset_extract(spark, source_dir), "decimal(20,4)"), history_severity=HISTORY_SEVERITY, row_limit=QUANTITY_LIMIT)


def datastore_target(spark: SparkSession, source_dir: str) -> HistoryTarget:
    base = _stage(asset_extract(spark, source_dir), "bigint")
    return HistoryTarget(DATASTORE, lambda run: base(run).select(*DATASTORE.data_columns), history_severity=HISTORY_SEVERITY)


def dimension_target(spark: SparkSession, source_dir: str) -> HistoryTarget:
    return HistoryTarget(DIMENSION, _stage(asset_extract(spark, source_dir), None, drop_reserved=True), history_severity=HISTORY_SEVERITY, repairs=True)


def mk_target(spark: SparkSession, source_dir: str, wh: Warehouse, spec: HistorySpec, layout: str) -> HistoryTarget:
    extract = asset_extract(spark, source_dir)
    presets = read_table(spark, source_dir, "master_key_presets")
    base = _stage(extract, "decimal(20,4)")

    def before(runs):
        keys = read_extract_runs(extract, runs).select("system_code", F.col("asset_number").alias("business_key"), "run_id")
        R.allocate(wh, presets, keys, "Asset")

    def stage(run):
        rows = resolve_master_keys(base(run), R.registry(wh), "Asset", "system_code", "asset_number", "asset_mk")
        return rows.select(*spec.data_columns)

    return HistoryTarget(spec, stage, layout=layout, history_severity=HISTORY_SEVERITY, before_load=before)


def _load(spark: SparkSession, source_dir: str, make, **kw) -> tuple[Warehouse, HistoryTarget]:
    wh = Warehouse.for_source(spark, source_dir)
    target = make(spark, source_dir) if make is not None else kw.pop("target")
    load_runs(wh, target, schedule(spark, source_dir, "Asset"), **kw)
    return wh, target


def master_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published asset master version table, after applying every run."""
    wh, target = _load(spark, source_dir, master_target)
    return published(wh, target)


def asset_master_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every asset run in order into one SCD2 version table with an Unknown row."""
    return master_versions(spark, source_dir).select(*MASTER_COLUMNS)


def asset_datastore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-store SCD2 copy: capacity truncated to a bigint, no Unknown row."""
    wh, target = _load(spark, source_dir, datastore_target)
    return published(wh, target).select("ds_sk", *DATASTORE.keys, *DATASTORE.attributes, *VALIDITY)


def asset_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart SCD2 dimension with generated keys, reserved key -1, raw capacity."""
    wh, target = _load(spark, source_dir, dimension_target)
    return published(wh, target).select("asset_key", *KEYS, *ATTRIBUTES, *VALIDITY)


def _mk_loaded(spark: SparkSession, source_dir: str, spec: HistorySpec, layout: str):
    wh = Warehouse.for_source(spark, source_dir)
    target = mk_target(spark, source_dir, wh, spec, layout)
    load_runs(wh, target, schedule(spark, source_dir, "Asset"))
    return wh, target


def asset_master_key_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """SCD2 keyed on the master key of each (system, asset number)."""
    wh, target = _mk_loaded(spark, source_dir, MK_HISTORY, "single")
    return published(wh, target).select("asset_mk", *MASTER_COLUMNS)


PAIR_COLUMNS = ("dw_table", "asset_mk", "asset_sk") + KEYS + ATTRIBUTES + (
    "dw_version",
    "dw_start_date",
    "dw_end_date",
    "dw_is_deleted",
    "dw_is_last_version",
)


def mk_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master-key pair as stored: ``dw_table`` names current or history."""
    wh, target = _mk_loaded(spark, source_dir, MK_PAIR, "pair")
    return pair_state(wh, target)


def pair_state(wh: Warehouse, target: HistoryTarget) -> DataFrame:
    """A pair as stored (``dw_table`` names the table), or its initial state."""
    from tessera.operators.history import split_pair

    if wh.last_commit(target.name) is None:
        return split_pair(published(wh, target))
    return wh.read(target.name)


def asset_master_key_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master-key versions stored as a current table and a history table."""
    from tessera.operators.history import pair_layout, versions_from_pair

    return pair_layout(versions_from_pair(mk_pair(spark, source_dir))).select(*PAIR_COLUMNS)


def asset_pair_as_of(spark: SparkSession, source_dir: str, at: _dt.datetime = _dt.datetime(2024, 4, 15, 12)) -> DataFrame:
    """The master-key pair as of ``at``: current rows started by then plus
    history rows covering it. Nothing near the present is hidden."""
    from tessera.operators.history import pair_as_of

    cols = KEYS + ATTRIBUTES + ("dw_version", "dw_start_date", "dw_end_date", "dw_is_deleted")
    return pair_as_of(mk_pair(spark, source_dir), at).select(*cols)


# reports over the final master history -----------------------------------------------------------


def last_effective(spark: SparkSession, source_dir: str, object_name: str = "Asset") -> _dt.datetime:
    return schedule(spark, source_dir, object_name)[-1].effective_at


def asset_history_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """History rules over the final asset version table at the last run's time."""
    from tessera.operators import checks as Q

    flags = Q.version_flags(master_versions(spark, source_dir), list(KEYS), last_effective(spark, source_dir), days=3)
    counts = Q.as_pairs(flags.agg(*Q.history_aggregates(3))).select(F.col("name").alias("check_name"), F.col("value").alias("actual"))
    sev = F.create_map(*[x for k, v in Q.HISTORY_SEVERITY.items() for x in (F.lit(k), F.lit(v))])
    return counts.select(
        "check_name",
        F.lit(0).cast("long").alias("expected"),
        "actual",
        (F.col("actual") == 0).alias("passed"),
        sev[F.col("check_name")].alias("severity"),
    )


def asset_history_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versions breaking a history rule, with one flag per rule."""
    from tessera.operators.checks import version_flags

    versions = master_versions(spark, source_dir)
    flagged = version_flags(versions, list(KEYS), last_effective(spark, source_dir))
    flags = ["multiple_current", "overlap", "duplicate_version", "deleted_key"]
    return flagged.filter(F.col(flags[0]) | F.col(flags[1]) | F.col(flags[2]) | F.col(flags[3])).select(
        *KEYS, "dw_version", *flags
    )


def asset_snapshot_as_of(spark: SparkSession, source_dir: str, at: _dt.datetime = _dt.datetime(2024, 3, 20)) -> DataFrame:
    """The asset master as it stood at ``at`` (Unknown row included)."""
    from tessera.operators.history import snapshot_as_of

    return snapshot_as_of(master_versions(spark, source_dir), at).select(*KEYS, *ATTRIBUTES, "dw_version")


def schedule_span(spark: SparkSession, source_dir: str) -> tuple[_dt.date, _dt.date]:
    row = read_table(spark, source_dir, "load_runs").agg(
        F.min(F.to_date("effective_at")).alias("lo"), F.max(F.to_date("effective_at")).alias("hi")
    ).first()
    return row.lo, row.hi


def month_ends(lo: _dt.date, hi: _dt.date):
    """Month-end instants (23:59:59) of every month from ``lo`` to ``hi``."""
    from tessera.functions.columns import date_lit

    first = F.trunc(date_lit(lo), "month")
    last = F.trunc(date_lit(hi), "month")
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    return F.transform(months, lambda m: F.to_timestamp_ntz(F.concat(F.last_day(m).cast("string"), F.lit(" 23:59:59"))))


def explode_month_ends(versions: DataFrame, lo: _dt.date, hi: _dt.date) -> DataFrame:
    """One row per (version, month end it covers): at most one per month."""
    ends = month_ends(lo, hi)
    covered = F.filter(ends, lambda m: (m >= F.col("dw_start_date")) & (m <= F.col("dw_end_date")))
    return versions.withColumn("month_end", F.explode(covered))


def asset_month_end_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Point-in-time asset snapshots at every month end of the schedule span."""
    lo, hi = schedule_span(spark, source_dir)
    versions = master_versions(spark, source_dir).filter(F.col("asset_sk") != -1)
    return explode_month_ends(versions, lo, hi).select("month_end", *KEYS, "dw_version", "site_code", "asset_class")


def asset_daily_live_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live assets per system at noon of every day of the schedule span.

    Each version adds +1 on its first covered day and -1 after its last; a
    running sum per system over a day spine gives the counts, so the work is
    proportional to versions plus days, not versions times days.
    """
    from tessera.functions.columns import date_lit

    lo, hi = schedule_span(spark, source_dir)
    v = master_versions(spark, source_dir).filter(F.col("asset_sk") != -1)
    noon = F.expr("INTERVAL 12 HOURS")
    s_day = F.to_date("dw_start_date")
    first = F.when(F.col("dw_start_date") <= F.to_timestamp_ntz(s_day) + noon, s_day).otherwise(F.date_add(s_day, 1))
    e_day = F.to_date("dw_end_date")
    last = F.when(F.col("dw_end_date") >= F.to_timestamp_ntz(e_day) + noon, e_day).otherwise(F.date_sub(e_day, 1))
    first = F.greatest(first, date_lit(lo))
    last = F.least(last, date_lit(hi))
    spans = v.select("system_code", first.alias("d0"), last.alias("d1")).filter(F.col("d0") <= F.col("d1"))
    deltas = spans.select(
        "system_code", F.explode(F.array(F.struct(F.col("d0").alias("day"), F.lit(1).alias("delta")), F.struct(F.date_add("d1", 1).alias("day"), F.lit(-1).alias("delta")))).alias("e")
    ).select("system_code", "e.day", "e.delta")
    per_day = deltas.groupBy("system_code", "day").agg(F.sum("delta").alias("delta"))
    spine = per_day.select("system_code").distinct().select(
        "system_code", F.explode(F.sequence(date_lit(lo), date_lit(hi))).alias("day")
    )
    from pyspark.sql import Window

    w = Window.partitionBy("system_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = spine.join(per_day, ["system_code", "day"], "left").withColumn(
        "live_assets", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("long")
    )
    return counted.filter(F.col("live_assets") > 0).select("day", "system_code", "live_assets")


def asset_rebuild_end_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each version's end recomputed from its successor's start."""
    from tessera.operators.history import rebuild_end_dates

    v = rebuild_end_dates(master_versions(spark, source_dir), list(KEYS), keep_sk="asset_sk")
    return v.select(*KEYS, "dw_version", "dw_start_date", "dw_end_date")


def asset_rewind(spark: SparkSession, source_dir: str, at: _dt.datetime = _dt.datetime(2024, 4, 1)) -> DataFrame:
    """The final asset version table rewound to ``at``."""
    v = rewind_versions(master_versions(spark, source_dir), at)
    return v.select(*KEYS, "dw_version", "dw_start_date", "dw_end_date", "dw_is_current", "dw_is_deleted")


# run-level reports ------------------------------------------------------------------------------


def audit_of(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    wh = Warehouse.for_source(spark, source_dir)
    return wh.audit().filter(F.col("target") == target)


def asset_batch_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch quantity checks recorded by every asset load."""
    master_versions(spark, source_dir)
    names = ["total_quantity", "quantity_pk", "quantity_limit", "null_pk", "unknown_member"]
    audit = audit_of(spark, source_dir, MASTER.target)
    return (
        audit.select("run_id", F.explode("checks").alias("c"))
        .select("run_id", "c.*")
        .filter(F.col("check_name").isin(names))
        .select("run_id", "check_name", "expected", "actual", "passed", "severity")
    )


def asset_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, updated, unchanged and deleted keys of every asset run."""
    master_versions(spark, source_dir)
    ok = F.col("status") == "Succeeded"
    audit = audit_of(spark, source_dir, MASTER.target)
    return audit.select(
        "run_id",
        "status",
        *[F.when(ok, F.col(c)).alias(n) for c, n in (("new_keys", "new_keys"), ("updated", "updated"), ("skipped", "skipped"), ("deleted", "deleted"))],
    )


def first_run(spark: SparkSession, source_dir: str, object_name: str, effective: _dt.datetime):
    for run in schedule(spark, source_dir, object_name):
        if run.effective_at == effective:
            return run
    raise LookupError(f"no {object_name} run effective {effective}")


def asset_change_rows(spark: SparkSession, source_dir: str, effective: _dt.datetime = _dt.datetime(2024, 4, 1)) -> DataFrame:
    """The change set of one asset run, with next version numbers."""
    wh, target = _load(spark, source_dir, master_target)
    run = first_run(spark, source_dir, "Asset", effective)
    ctx = context(run, MASTER)
    staged = target.stage(run)
    state = read_state(wh, target, ctx, staged.schema, before_run=run.run_id)
    rest = rewind_versions(state, ctx.effective).filter(F.col("asset_sk") != -1)
    tagged = tag_changes(rest, fingerprint(staged.distinct(), MASTER), MASTER, ctx.full_like)
    return change_set(tagged, MASTER).select(*KEYS, "change_type", "next_version")


def asset_replay_backdated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The asset history right after the backdated correction run.

    A run whose effective time is earlier than that of a run executed before it
    rewinds the history to its time and then loads; versions of the later runs
    are discarded (their audit row says they must be rerun).
    """
    wh, target = _load(spark, source_dir, master_target)
    runs = schedule(spark, source_dir, "Asset")
    backdated = None
    for i, run in enumerate(runs):
        if any(p.effective_at > run.effective_at for p in runs[:i]):
            backdated = run
    if backdated is None:
        raise LookupError("no backdated asset run")
    row = [r for r in wh.audit_rows(target.name) if r.run_id == backdated.run_id][-1]
    if row.status != "Succeeded":
        row = wh.last_commit(target.name, before_run=backdated.run_id)
    return wh.read_commit(row, target.name).select(*MASTER_COLUMNS)


def asset_history_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume the asset loads after a stop inside a run.

    The sequence is applied into its own target, stopped before the commit of a
    run in the middle of the schedule, then resumed: the published table and
    audit show the last committed run and loading continues with the next one.
    """
    from tessera.plans.loading import Interrupted

    wh = Warehouse.for_source(spark, source_dir)
    base = master_target(spark, source_dir)
    spec = HistorySpec("asset_history_resume", MASTER.sk, MASTER.keys, MASTER.attributes)
    target = HistoryTarget(spec, base.stage, history_severity=HISTORY_SEVERITY)
    runs = schedule(spark, source_dir, "Asset")
    if not wh.processed_runs(spec.target):
        middle = runs[len(runs) // 2].run_id
        try:
            load_runs(wh, target, runs, stop_before=middle)
        except Interrupted:
            pass
    load_runs(wh, target, runs)
    return published(wh, target).select(*MASTER_COLUMNS)


MART_EXTRACT = T.StructType(
    [
        T.StructField("run_id", T.IntegerType()),
        T.StructField("asset_key", T.LongType()),
        T.StructField("system_code", T.StringType()),
        T.StructField("asset_number", T.StringType()),
        T.StructField("asset_name", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("capacity", T.DoubleType()),
        T.StructField("commissioned_on", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)
MART_ATTRIBUTES = ("asset_name", "asset_class", "site_code", "capacity", "commissioned_on", "is_active")
EXTERNAL_KEY = HistorySpec("asset_dimension_external_key", "asset_key", KEYS, MART_ATTRIBUTES, unknown=False, sk_from_source=True)


def asset_dimension_external_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """A mart dimension whose source supplies the integer key of each asset and its own Unknown row.

    No key is generated and no Unknown row is added. The key is compared like any other column, so an asset that gets another
    one gets a new version.
    """
    extract = require_schema(read_table(spark, source_dir, "asset_mart_extracts"), MART_EXTRACT)
    target = HistoryTarget(EXTERNAL_KEY, lambda run: read_extract_run(extract, run.run_id).select(*EXTERNAL_KEY.data_columns), history_severity=HISTORY_SEVERITY)
    wh = Warehouse.for_source(spark, source_dir)
    load_runs(wh, target, schedule(spark, source_dir, "Asset"))
    return published(wh, target).select("asset_key", *KEYS, *MART_ATTRIBUTES, *VALIDITY)
