"""The warehouse folder: versioned tables, publication and the audit log.

Parquet has no UPDATE or MERGE and a folder cannot be overwritten while it is
read, so every load computes the next state of its target and writes it to a
fresh folder beside the published one. The load is committed by appending one
audit row that names the folders it published. Readers take the folders of a
target's latest succeeded audit row, so a failed or interrupted load publishes
nothing and leaves the previous state in place; earlier folders are kept.

The folder lives under the session's checkpoint directory (the shared folder a
cluster names in ``spark.checkpoint.dir``), one per Spark application and source
folder. Writing each state to storage also cuts the lineage between loads.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import threading
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.history import rewind_versions, split_pair

CHECK_TYPE = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("expected", T.LongType()),
        T.StructField("actual", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("severity", T.StringType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType(), False),
        T.StructField("run_id", T.IntegerType(), False),
        T.StructField("object_name", T.StringType()),
        T.StructField("load_mode", T.StringType()),
        T.StructField("effective_at", T.TimestampNTZType()),
        T.StructField("session_no", T.StringType()),
        T.StructField("package_name", T.StringType()),
        T.StructField("status", T.StringType(), False),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("new_keys", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("skipped", T.LongType()),
        T.StructField("deleted", T.LongType()),
        T.StructField("sk_high", T.LongType()),
        T.StructField("state_rows", T.LongType()),
        T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
        T.StructField("rewound_to", T.TimestampNTZType()),
        T.StructField("checks", T.ArrayType(CHECK_TYPE)),
        T.StructField("message", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
    ]
)


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    On a cluster it must be configured (``spark.checkpoint.dir``); only a local
    session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def _fingerprint(source_dir: str) -> str:
    h = hashlib.sha256(os.path.abspath(source_dir).encode() if "://" not in source_dir else source_dir.encode())
    if os.path.isdir(source_dir):
        for name in sorted(os.listdir(source_dir)):
            st = os.stat(os.path.join(source_dir, name))
            h.update(f"{name}:{st.st_size}:{int(st.st_mtime)}".encode())
    return h.hexdigest()[:16]


class LoadFailed(RuntimeError):
    """A fatal check failed; nothing was published. ``row`` is the load's audit row, if it has one."""

    def __init__(self, message: str, checks: list[dict] | None = None, row: Row | None = None):
        super().__init__(message)
        self.checks = checks or []
        self.row = row


_SHARED: dict[tuple[int, str], "Warehouse"] = {}
#: Setting that names a folder, shared by the cluster, where warehouses last.
LASTING = "spark.tessera.warehouse.dir"


class Warehouse:
    """Versioned, audited tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._audit: list[Row] | None = None
        self._seq = 0
        self._lock = threading.Lock()

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """The warehouse for the extracts in ``source_dir``.

        With the setting ``spark.tessera.warehouse.dir`` it lasts: later applications that name the same
        source resume after its last committed run, also when new extracts have arrived. Without it the
        warehouse lies under the session's checkpoint directory and serves one application.
        """
        lasting = spark.conf.get(LASTING, None)
        if lasting:
            root = f"{lasting.rstrip('/')}/{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:16]}"
        else:
            root = f"{work_root(spark)}/warehouse/{_fingerprint(source_dir)}"
        key = (id(spark.sparkContext), root)
        if key not in _SHARED:
            _SHARED[key] = cls(spark, root)
        return _SHARED[key]

    # storage -----------------------------------------------------------------
    def new_folder(self, table: str, tag: str | int = "") -> str:
        return f"{self.root}/{table}/{tag}-{uuid.uuid4().hex[:12]}"

    def write(self, df: DataFrame, table: str, tag: str | int = "") -> str:
        path = self.new_folder(table, tag)
        df.write.mode("errorifexists").parquet(path)
        return path

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(f"{self.root}/{table}")

    def read_appended(self, table: str, schema: T.StructType) -> DataFrame:
        path = f"{self.root}/{table}"
        if self._exists(path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    # audit -------------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def audit_rows(self, target: str | None = None) -> list[Row]:
        """Audit rows in commit order; one per applied run, so schedule-sized."""
        with self._lock:
            if self._audit is None:
                rows = self.audit().collect()
                self._audit = sorted(rows, key=lambda r: (r.seq or 0, r.logged_at))
            rows = list(self._audit)
        return [r for r in rows if target is None or r.target == target]

    def audit(self) -> DataFrame:
        path = f"{self.root}/_audit"
        if not self._exists(path):
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return self.spark.read.schema(AUDIT_SCHEMA).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").json(path)

    def log(self, **values) -> Row:
        """Append one audit row; this is the commit point of a load.

        The row is written under a hidden name and renamed into place, so a
        reader never sees half of it.
        """
        with self._lock:
            self._seq += 1
            seq = self._seq
        values.setdefault("logged_at", _dt.datetime.now().replace(microsecond=0))
        values.setdefault("seq", int(_dt.datetime.now().timestamp() * 1000) * 1000 + seq % 1000)
        record = {f.name: values.get(f.name) for f in AUDIT_SCHEMA.fields}
        record["checks"] = [dict(c) for c in (record["checks"] or [])] or None
        text = json.dumps(record, default=_json_default, ensure_ascii=False) + "\n"
        name = f"{values['run_id']}-{uuid.uuid4().hex[:12]}.json"
        tmp, fs = self._fs(f"{self.root}/_audit/.{name}.tmp")
        out = fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        final, _ = self._fs(f"{self.root}/_audit/{name}")
        if not fs.rename(tmp, final):
            raise OSError(f"could not commit audit row {name}")
        row = Row(**{k: record[k] if k != "checks" else [Row(**c) for c in (record["checks"] or [])] for k in record})
        with self._lock:
            if self._audit is not None:
                self._audit.append(row)
        return row

    def last_commit(self, target: str, before_run: int | None = None, succeeded: bool = True) -> Row | None:
        rows = [
            r
            for r in self.audit_rows(target)
            if (not succeeded or r.status == "Succeeded") and (before_run is None or r.run_id < before_run)
        ]
        return rows[-1] if rows else None

    def processed_runs(self, target: str) -> set[int]:
        return {r.run_id for r in self.audit_rows(target)}

    def published(self, target: str, before_run: int | None = None) -> dict[str, str] | None:
        row = self.last_commit(target, before_run)
        return dict(row.tables) if row is not None else None

    def read(self, target: str, table: str | None = None, before_run: int | None = None) -> DataFrame:
        row = self.last_commit(target, before_run)
        if row is None:
            raise LookupError(f"{target} has not been published")
        return self.read_commit(row, table or target)

    def read_commit(self, row: Row, table: str) -> DataFrame:
        """A table as a commit left it. One that shares its folder with later runs is rewound to the next one's time."""
        df = self.spark.read.parquet(row.tables[table])
        if row.rewound_to is None:
            return df
        rewound = rewind_versions(df, row.rewound_to)
        return split_pair(rewound) if "dw_table" in df.columns else rewound


def _json_default(value):
    if isinstance(value, (_dt.datetime, _dt.date)):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return value.asDict()
    raise TypeError(type(value))


__all__ = ["AUDIT_SCHEMA", "CHECK_TYPE", "LoadFailed", "Warehouse", "work_root"]
