"""Reading source extracts and the load schedule.

An extract table holds the rows of every load run, tagged with ``run_id``. The
schedule (``load_runs``) says when and how each run is applied. It has one row
per run, so it is small whatever the data volume and is collected to the driver
to drive the run loop; extract rows never are.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class SchemaMismatch(ValueError):
    """An extract lacks a declared column or carries it with another type."""


def require_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Check names and types against a declared schema and select those columns.

    A missing column would otherwise read as NULL, and a changed type would be
    cast silently, so both fail the job instead.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def read_orc_extract(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read the ORC files of one extract, each of which must have the declared columns and types.

    The executors read the schemas in all footers, which fails on a type that differs between files. A column that one file
    lacks would read as NULL, so files where a column has no value at all are looked at one by one.
    """
    rows = require_schema(spark.read.option("mergeSchema", True).orc(path), declared)
    file = F.col("_metadata.file_path")
    filled = spark.read.schema(declared).orc(path).groupBy(file.alias("file")).agg(*[F.max(F.col(c).isNotNull()).alias(c) for c in declared.names])
    for row in filled.filter(" OR ".join(f"NOT `{c}`" for c in declared.names)).select("file").toLocalIterator():
        require_schema(spark.read.orc(row.file), declared)
    return rows


def read_extract_run(extract: DataFrame, run_id: int) -> DataFrame:
    """The rows one run delivered; the filter reaches the Parquet scan."""
    return extract.filter(F.col("run_id") == F.lit(run_id))


def read_extract_runs(extract: DataFrame, runs: list[LoadRun]) -> DataFrame:
    """The rows that several runs delivered."""
    return extract.filter(F.col("run_id").isin([run.run_id for run in runs]))


MODES = {"initial": "Initial", "full": "Full", "delta": "Delta"}


@dataclass(frozen=True)
class LoadRun:
    run_id: int
    object_name: str
    load_mode: str
    effective_at: _dt.datetime
    file_date: _dt.date
    file_path: str
    started_at: _dt.datetime
    session_no: str
    package_name: str
    note: str | None

    @property
    def full_like(self) -> bool:
        """Initial and Full runs hold every live key, so absent keys are deletes."""
        return self.load_mode in ("Initial", "Full")


def normalise_mode(mode: str) -> str:
    try:
        return MODES[mode.strip().lower()]
    except KeyError as exc:
        raise ValueError(f"unknown load mode {mode!r}") from exc


def schedule(spark: SparkSession, source_dir: str, object_name: str | None = None) -> list[LoadRun]:
    """Runs in execution order (ascending ``run_id``), modes normalised."""
    df = read_table(spark, source_dir, "load_runs")
    if object_name is not None:
        df = df.filter(F.col("object_name") == object_name)
    rows = df.orderBy("run_id").collect()
    return [
        LoadRun(
            run_id=r.run_id,
            object_name=r.object_name,
            load_mode=normalise_mode(r.load_mode),
            effective_at=r.effective_at.replace(microsecond=0),
            file_date=r.file_date,
            file_path=r.file_path,
            started_at=r.started_at,
            session_no=r.session_no,
            package_name=r.package_name,
            note=r.note,
        )
        for r in rows
    ]
