"""Slowly changing dimension type 2 over a version table.

A version table has one row per version of a key, valid from ``dw_start_date``
to ``dw_end_date`` (both inclusive). An open version ends at the sentinel
9999-12-31. Loading a batch at effective time ``H`` means:

1. **rewind**: discard versions starting at or after ``H`` and reopen versions
   ending at or after ``H - 1s`` (a no-op for a load later than all history);
2. **classify** every distinct batch row against the open versions: ``New`` (no
   open version), ``Update`` (attributes differ) or ``Skip``; in Initial and
   Full loads an open key absent from the batch is a ``Delete``;
3. **apply**: superseded and deleted versions end at ``H - 1s``; new versions
   start at ``H`` (first versions of an Initial load at 1990-01-01) with the
   key's last version number + 1.

Classification is one shuffle: the state and the batch are unioned and a window
partitioned by the key computes, per key, the open version's fingerprint, the
batch fingerprint and the last version number. No join is needed, and a key
holds at most one row per load, so no group grows with the data.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import END_OF_TIME, INITIAL_DATE, minus_one_second, ts_lit, ts_text
from tessera.functions.hashing import q, row_hash

CONTROL_COLUMNS = (
    "dw_hash",
    "dw_version",
    "dw_start_date",
    "dw_end_date",
    "dw_is_current",
    "dw_is_deleted",
    "dw_is_last_version",
    "dw_session_no",
    "dw_package_name",
    "dw_update_date",
    "dw_change",
    "dw_in_batch",
)


@dataclass(frozen=True)
class HistorySpec:
    """What a version table keeps.

    ``keys`` are the business key columns; ``mk`` names a master-key column that
    replaces them as the match key. ``attributes`` are the other stored
    columns. ``sk_from_source`` keeps a surrogate key the source supplies
    instead of generating one. A change of the ``untracked`` attributes alone
    makes no version; they are stored as the run that made the version gave them.
    """

    target: str
    sk: str
    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    mk: str | None = None
    unknown: bool = True
    unknown_decimal: float | None = None
    compare: str = "hash"
    initial_backdate: bool = True
    day_grain: bool = False
    sk_from_source: bool = False
    always_full: bool = False
    string_unknown: str = "UNKNOWN"
    unknown_overrides: dict = field(default_factory=dict)
    untracked: tuple[str, ...] = ()

    @property
    def match_keys(self) -> tuple[str, ...]:
        return (self.mk,) if self.mk else self.keys

    @property
    def data_columns(self) -> tuple[str, ...]:
        lead = (self.mk,) if self.mk else ()
        sk = (self.sk,) if self.sk_from_source else ()
        return lead + sk + self.keys + self.attributes

    @property
    def compared_columns(self) -> tuple[str, ...]:
        sk = (self.sk,) if self.sk_from_source else ()
        return sk + self.keys + tuple(a for a in self.attributes if a not in self.untracked)


@dataclass(frozen=True)
class RunContext:
    """One load: its run, mode, effective time and audit stamps."""

    run_id: int
    mode: str
    effective: _dt.datetime
    session_no: str
    package_name: str
    loaded_at: _dt.datetime

    @property
    def full_like(self) -> bool:
        return self.mode in ("Initial", "Full")


def E() -> Column:
    return ts_lit(END_OF_TIME)


def version_schema(spec: HistorySpec, data_schema: T.StructType) -> T.StructType:
    fields = [] if spec.sk_from_source else [T.StructField(spec.sk, T.LongType())]
    by_name = {f.name: f for f in data_schema.fields}
    fields += [T.StructField(c, by_name[c].dataType) for c in spec.data_columns]
    fields += [
        T.StructField("dw_hash", T.StringType()),
        T.StructField("dw_version", T.IntegerType()),
        T.StructField("dw_start_date", T.TimestampNTZType()),
        T.StructField("dw_end_date", T.TimestampNTZType()),
        T.StructField("dw_is_current", T.BooleanType()),
        T.StructField("dw_is_deleted", T.BooleanType()),
        T.StructField("dw_is_last_version", T.BooleanType()),
        T.StructField("dw_session_no", T.StringType()),
        T.StructField("dw_package_name", T.StringType()),
        T.StructField("dw_update_date", T.TimestampNTZType()),
        T.StructField("dw_change", T.StringType()),
        T.StructField("dw_in_batch", T.BooleanType()),
    ]
    return T.StructType(fields)


def unknown_member(spark: SparkSession, spec: HistorySpec, data_schema: T.StructType, ctx: RunContext) -> DataFrame:
    """The Unknown row: key -1, strings 'UNKNOWN', version 1, always valid."""
    schema = version_schema(spec, data_schema)
    values = []
    for f in schema.fields:
        name, dtype = f.name, f.dataType
        if name in spec.unknown_overrides:
            v = spec.unknown_overrides[name]
        elif name in (spec.sk, spec.mk):
            v = -1
        elif name in CONTROL_COLUMNS:
            v = {
                "dw_hash": "",
                "dw_version": 1,
                "dw_start_date": _dt.datetime(1990, 1, 1),
                "dw_end_date": _dt.datetime(9999, 12, 31),
                "dw_is_current": True,
                "dw_is_deleted": False,
                "dw_is_last_version": None,
                "dw_session_no": ctx.session_no,
                "dw_package_name": ctx.package_name,
                "dw_update_date": ctx.loaded_at,
                "dw_change": "Carry",
                "dw_in_batch": False,
            }[name]
        elif isinstance(dtype, T.StringType):
            v = spec.string_unknown
        elif isinstance(dtype, T.DecimalType) and spec.unknown_decimal is not None:
            import decimal

            v = decimal.Decimal(spec.unknown_decimal).quantize(decimal.Decimal(1).scaleb(-dtype.scale))
        else:
            v = None
        values.append(v)
    return spark.createDataFrame([tuple(values)], schema)


def empty_versions(spark: SparkSession, spec: HistorySpec, data_schema: T.StructType, ctx: RunContext) -> DataFrame:
    if spec.unknown and not spec.sk_from_source:
        return unknown_member(spark, spec, data_schema, ctx)
    return spark.createDataFrame([], version_schema(spec, data_schema))


def claims_unknown(spec: HistorySpec) -> Column:
    """Whether a row's business key is that of the reserved member: last part '-1', or all parts 'UNKNOWN'."""
    unknown = F.lit(True)
    for key in spec.keys:
        unknown = unknown & (F.col(key) == spec.string_unknown)
    return F.coalesce((F.col(spec.keys[-1]) == "-1") | unknown, F.lit(False))


def repair_unknown_member(versions: DataFrame, spec: HistorySpec) -> DataFrame:
    """The version table with exactly one reserved member, whose surrogate key is -1.

    Rows that claim to be it under another surrogate key go, and the Unknown row is added if there is none.
    """
    kept = versions.filter((F.col(spec.sk) == -1) | ~claims_unknown(spec))
    ctx = RunContext(0, "Initial", _dt.datetime(1990, 1, 1), None, None, None)
    own = unknown_member(versions.sparkSession, spec, versions.schema, ctx).select(versions.columns)
    return kept.unionByName(own.join(kept.filter(F.col(spec.sk) == -1).select(spec.sk), spec.sk, "left_anti"))


def rewind_versions(versions: DataFrame, at: _dt.datetime) -> DataFrame:
    """The version table as it stood just before ``at``.

    Versions starting at or after ``at`` are discarded (those backdated to the
    initial date never are); versions ending at or after ``at - 1s`` are open
    again and no longer deleted. No join is needed.
    """
    h = ts_lit(at)
    reopen = F.col("dw_end_date") >= minus_one_second(h)
    kept = versions.filter((F.col("dw_start_date") < h) | (F.col("dw_start_date") == ts_lit(INITIAL_DATE)))
    return kept.withColumns(
        {
            "dw_end_date": F.when(reopen, E()).otherwise(F.col("dw_end_date")),
            "dw_is_current": F.when(reopen, F.lit(True)).otherwise(F.col("dw_is_current")),
            "dw_is_deleted": F.when(reopen, F.lit(False)).otherwise(F.col("dw_is_deleted")),
        }
    )


def fingerprint(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add ``dw_hash``: the unambiguous hash of the compared columns."""
    return df.withColumn("dw_hash", row_hash(df, spec.compared_columns))


def key_bucket(keys: list[str], buckets: int) -> Column:
    return F.expr(f"pmod(xxhash64({', '.join(q(k) for k in keys)}), {int(buckets)})")


#: Hash buckets for each task of a shuffle; many small ones spread evenly over the tasks.
BUCKETS_PER_TASK = 16


def by_bucket(rows: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Shuffle rows so that those of a hash bucket (``_bucket``) meet in one task, with a task for every few buckets."""
    rows, tasks = rows.withColumn("_bucket", key_bucket(keys, buckets)), buckets // BUCKETS_PER_TASK
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return rows.repartition(tasks, "_bucket") if tasks > usual else rows.repartition("_bucket")


END_SQL = f"TIMESTAMP_NTZ '{END_OF_TIME}'"


def tag_changes(versions: DataFrame, batch: DataFrame, spec: HistorySpec, full_like: bool, buckets: int = 200) -> DataFrame:
    """Union state and batch and label every row (``dw_change``).

    State rows become ``Carry``, ``Skip``, ``Closed`` (superseded) or ``Delete``;
    batch rows ``New``, ``Update`` or ``Same`` (dropped later). Batch rows get
    ``_next_version``; every row gets ``_last_closed`` (the newest closed
    version number of its key after the load) and ``_bucket``, a hash of the
    key. Rows are shuffled once, on ``_bucket``; the key windows and the
    numbering of new surrogate keys both run within that partitioning.
    """
    keys = list(spec.match_keys)
    s = versions.withColumn("_src", F.lit(0))
    b = batch.withColumn("_src", F.lit(1))
    u = by_bucket(s.unionByName(b, allowMissingColumns=True), keys, buckets)
    over = f"OVER (PARTITION BY _bucket, {', '.join(q(k) for k in keys)})"
    is_open = f"(_src = 0 AND dw_end_date = {END_SQL})"
    fp = f"struct({', '.join(q(c) for c in spec.compared_columns)})" if spec.compare == "value" else "dw_hash"
    u = u.selectExpr(
        "*",
        f"max(CASE WHEN {is_open} THEN 1 ELSE 0 END) {over} AS _has_open",
        f"max(CASE WHEN _src = 1 THEN 1 ELSE 0 END) {over} AS _in_batch",
        f"max(CASE WHEN {is_open} THEN {fp} END) {over} AS _open_fp",
        f"max(CASE WHEN _src = 1 THEN {fp} END) {over} AS _batch_fp",
        f"max(CASE WHEN _src = 0 THEN dw_version END) {over} AS _last_version",
        f"max(CASE WHEN _src = 0 AND NOT {is_open} THEN dw_version END) {over} AS _last_closed_before",
        f"max(CASE WHEN {is_open} THEN dw_version END) {over} AS _open_version",
    )
    full = "true" if full_like else "false"
    same = "(_open_fp <=> _batch_fp)"
    change = f"""CASE
        WHEN _src = 0 AND NOT {is_open} THEN 'Carry'
        WHEN _src = 0 AND _in_batch = 1 AND NOT {same} THEN 'Closed'
        WHEN _src = 0 AND _in_batch = 1 THEN 'Skip'
        WHEN _src = 0 AND {full} THEN 'Delete'
        WHEN _src = 0 THEN 'Carry'
        WHEN _has_open = 0 THEN 'New'
        WHEN NOT {same} THEN 'Update'
        ELSE 'Same' END"""
    closes = f"(_has_open = 1 AND ((_in_batch = 1 AND NOT {same}) OR (_in_batch = 0 AND {full})))"
    return u.withColumns(
        {
            "dw_change": F.expr(change),
            "_next_version": F.expr("CAST(CASE WHEN _src = 1 THEN coalesce(_last_version, 0) + 1 END AS INT)"),
            "_last_closed": F.expr(f"CASE WHEN {closes} THEN _open_version ELSE _last_closed_before END"),
        }
    )


def change_set(tagged: DataFrame, spec: HistorySpec) -> DataFrame:
    """One row per key of the batch and per open key it deletes."""
    ch = F.col("dw_change")
    return tagged.filter((F.col("_src") == 1) | (ch == "Delete")).select(
        *spec.match_keys,
        *[c for c in spec.keys if c not in spec.match_keys],
        F.when(ch == "Same", "Skip").otherwise(ch).alias("change_type"),
        F.when(ch.isin("New", "Update"), F.col("_next_version")).cast("int").alias("next_version"),
    )


def consecutive_keys(df: DataFrame, sk: str, order: list[str], after: int, buckets: int) -> DataFrame:
    """Keys ``after + 1``, ``after + 2``, ... without gaps, for rows unique on ``order``.

    The rows of each hash bucket are counted first; the sums of these counts are the offsets from which the buckets
    number their rows. ``df`` is read twice, so it must give the same rows each time.
    """
    bucketed = df.withColumn("_bucket", key_bucket(order, buckets))
    offsets, high = [], after
    for row in bucketed.groupBy("_bucket").count().orderBy("_bucket").collect():  # one row per bucket
        offsets.append((row._bucket, high))
        high += row["count"]
    starts = F.broadcast(df.sparkSession.createDataFrame(offsets, "_bucket long, _offset long"))
    w = Window.partitionBy("_bucket").orderBy(*order)
    numbered = bucketed.withColumn("_nth", F.row_number().over(w)).join(starts, "_bucket")
    return numbered.withColumn(sk, F.col("_offset") + F.col("_nth")).drop("_bucket", "_offset", "_nth")


def first_versions_from(versions: DataFrame, column: str) -> DataFrame:
    """Versions whose first one starts when the source says (midnight of its date ``column``), if that is earlier."""
    own = F.col(column).cast("timestamp_ntz")
    start = F.when((F.col("dw_version") == 1) & (own < F.col("dw_start_date")), own).otherwise(F.col("dw_start_date"))
    return versions.withColumn("dw_start_date", start)


def assign_surrogate_keys(df: DataFrame, sk: str, order: list[str], after: int, buckets: int) -> DataFrame:
    """Distinct positive keys above ``after`` for rows unique on ``order``.

    Rows are spread over ``buckets`` by a hash of ``order`` (column
    ``_bucket``, reused when present) and numbered within their bucket; bucket
    ``b``'s n-th row gets ``after + (n - 1) * buckets + b + 1``. The result is
    deterministic, needs no global ordering and no driver round trip; values
    may leave gaps.
    """
    had = "_bucket" in df.columns
    if not had:
        df = df.withColumn("_bucket", key_bucket(order, buckets))
    w = Window.partitionBy("_bucket").orderBy(*order)
    out = df.withColumn(sk, F.lit(after) + (F.row_number().over(w) - 1) * F.lit(buckets) + F.col("_bucket") + 1)
    return out if had else out.drop("_bucket")


def numbered_key(sk_expr: str, fresh: str, order: list[str], after: int, buckets: int) -> str:
    """SQL for a surrogate key: rows where ``fresh`` holds get a new key (see
    ``assign_surrogate_keys``), others keep ``sk_expr``. It numbers within the
    ``_bucket`` partitioning the rows already have, so it adds no shuffle."""
    rn = f"row_number() OVER (PARTITION BY _bucket, ({fresh}) ORDER BY {', '.join(q(k) for k in order)})"
    return f"CASE WHEN {fresh} THEN {int(after)} + ({rn} - 1) * {int(buckets)} + _bucket + 1 ELSE {sk_expr} END"


def apply_rows(tagged: DataFrame, spec: HistorySpec, ctx: RunContext, sk_after: int, buckets: int) -> DataFrame:
    """Every tagged row becomes one output row in a single projection: state
    rows are closed, deleted or kept; New and Update batch rows become open
    versions with new surrogate keys; ``Same`` batch rows are dropped. The
    Unknown row is not among them; ``_bucket`` stays."""
    h = f"TIMESTAMP_NTZ '{ts_text(ctx.effective)}'"
    hm1 = f"({h} - INTERVAL 1 SECOND)"
    columns = version_schema(spec, tagged.select(*spec.data_columns).schema).fieldNames()
    closing = "dw_change IN ('Closed', 'Delete')"
    fresh = "_src = 1"
    backdate = "true" if (ctx.mode == "Initial" and spec.initial_backdate) else "false"
    end = f"CASE WHEN {fresh} THEN {END_SQL} WHEN {closing} THEN {hm1} ELSE dw_end_date END"
    exprs = {
        "dw_version": f"CASE WHEN {fresh} THEN _next_version ELSE dw_version END",
        "dw_start_date": f"CASE WHEN {fresh} AND {backdate} AND _next_version = 1 THEN TIMESTAMP_NTZ '{INITIAL_DATE}' WHEN {fresh} THEN {h} ELSE dw_start_date END",
        "dw_end_date": end,
        "dw_is_current": f"CASE WHEN {fresh} THEN true WHEN {closing} THEN false ELSE dw_is_current END",
        "dw_is_deleted": f"CASE WHEN {fresh} THEN false WHEN dw_change = 'Delete' THEN true ELSE dw_is_deleted END",
        "dw_is_last_version": f"CASE WHEN ({end}) = {END_SQL} THEN CAST(NULL AS BOOLEAN) ELSE dw_version = _last_closed END",
        "dw_session_no": f"CASE WHEN {fresh} THEN {_sql_text(ctx.session_no)} ELSE dw_session_no END",
        "dw_package_name": f"CASE WHEN {fresh} THEN {_sql_text(ctx.package_name)} ELSE dw_package_name END",
        "dw_update_date": f"CASE WHEN {fresh} THEN TIMESTAMP_NTZ '{ts_text(ctx.loaded_at)}' ELSE dw_update_date END",
        "dw_change": f"CASE WHEN {fresh} OR dw_change = 'Skip' OR {closing} THEN dw_change ELSE 'Carry' END",
        "dw_in_batch": "_in_batch = 1",
    }
    if not spec.sk_from_source:
        exprs[spec.sk] = numbered_key(q(spec.sk), fresh, list(spec.match_keys), sk_after, buckets)
    rows = tagged.filter("NOT (_src = 1 AND dw_change = 'Same')")
    return rows.selectExpr(*[f"{exprs[c]} AS {q(c)}" if c in exprs else q(c) for c in columns], "_bucket")


def _sql_text(value) -> str:
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def snapshot_as_of(versions: DataFrame, at) -> DataFrame:
    """Versions valid at ``at`` whatever their deleted flag, which only tells
    how a version later ended."""
    t = ts_lit(at) if not isinstance(at, Column) else at
    return versions.filter((F.col("dw_start_date") <= t) & (F.col("dw_end_date") >= t))


def rebuild_end_dates(versions: DataFrame, keys: list[str], keep_sk: str | None = None) -> DataFrame:
    """Each end becomes the next version's start - 1s; the last version ends at
    the sentinel if current, else keeps its end. Gaps are filled."""
    w = Window.partitionBy(*keys).orderBy("dw_version")
    nxt = F.lead("dw_start_date").over(w)
    end = (
        F.when(nxt.isNotNull(), minus_one_second(nxt))
        .when(F.col("dw_is_current"), E())
        .otherwise(F.col("dw_end_date"))
    )
    if keep_sk:
        end = F.when(F.col(keep_sk) == -1, F.col("dw_end_date")).otherwise(end)
    return versions.withColumn("dw_end_date", end)


def split_pair(versions: DataFrame) -> DataFrame:
    """Tag each version with the table of a current + history pair it belongs in."""
    return versions.withColumn("dw_table", F.when(F.col("dw_end_date") == E(), "current").otherwise("history"))


def pair_as_of(pair: DataFrame, at) -> DataFrame:
    """Current rows started by ``at`` plus history rows covering it, with the
    end date and deleted flag of current rows filled in."""
    t = ts_lit(at)
    cur = pair.filter((F.col("dw_table") == "current") & (F.col("dw_start_date") <= t)).withColumns(
        {"dw_end_date": E(), "dw_is_deleted": F.lit(False)}
    )
    hist = pair.filter((F.col("dw_table") == "history") & (F.col("dw_start_date") <= t) & (F.col("dw_end_date") >= t))
    return cur.unionByName(hist)


def pair_layout(versions: DataFrame) -> DataFrame:
    """Present a version table as the union of its current and history tables:
    current rows have NULL end, deleted and last-version columns."""
    cur = F.col("dw_end_date") == E()
    return versions.withColumns(
        {
            "dw_table": F.when(cur, "current").otherwise("history"),
            "dw_end_date": F.when(cur, F.lit(None)).otherwise(F.col("dw_end_date")),
            "dw_is_deleted": F.when(cur, F.lit(None)).otherwise(F.col("dw_is_deleted")),
            "dw_is_last_version": F.when(cur, F.lit(None)).otherwise(F.col("dw_is_last_version")),
        }
    )


def versions_from_pair(pair: DataFrame) -> DataFrame:
    """The version table of a pair: current rows end at the sentinel."""
    cur = F.col("dw_table") == "current"
    return pair.withColumns(
        {
            "dw_end_date": F.when(cur, E()).otherwise(F.col("dw_end_date")),
            "dw_is_deleted": F.when(cur, F.lit(False)).otherwise(F.col("dw_is_deleted")),
            "dw_is_current": cur,
        }
    )


def rewind_pair(pair: DataFrame, keys: list[str], at: _dt.datetime) -> DataFrame:
    """Rewind a current + history pair to just before ``at``: current becomes
    the versions valid at ``at - 1s``; history keeps rows ending before it, the
    newest remaining row of each key marked last. Versions keep their keys."""
    t = minus_one_second(ts_lit(at))
    cur = pair.filter((F.col("dw_table") == "current") & (F.col("dw_start_date") <= t))
    back = pair.filter((F.col("dw_table") == "history") & (F.col("dw_start_date") <= t) & (F.col("dw_end_date") >= t))
    moved = cur.unionByName(back).withColumns(
        {
            "dw_table": F.lit("current"),
            "dw_end_date": F.lit(None).cast("timestamp_ntz"),
            "dw_is_deleted": F.lit(None).cast("boolean"),
            "dw_is_last_version": F.lit(None).cast("boolean"),
        }
    )
    hist = pair.filter((F.col("dw_table") == "history") & (F.col("dw_end_date") < t))
    w = Window.partitionBy(*keys)
    hist = hist.withColumn("dw_is_last_version", F.col("dw_version") == F.max("dw_version").over(w))
    return moved.unionByName(hist)
