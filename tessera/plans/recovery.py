"""Jobs that put asset tables right again: after a backdated correction, from an archive of extract files, and after
damage to the reserved Unknown row."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import checks as Q
from tessera.operators.history import claims_unknown, repair_unknown_member
from tessera.plans import assets
from tessera.plans.loading import apply_run, attempt
from tessera.sources.extracts import read_orc_extract, schedule
from tessera.sources.warehouse import LoadFailed, Warehouse


def asset_correction_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """The asset history with backdated corrections in place and nothing lost.

    A backdated run discards what later-effective runs made. These are applied again, in order of their effective
    time, before the next run. Each run and rerun has its audit row, from which an interrupted job goes on.
    """
    wh = Warehouse.for_source(spark, source_dir)
    base = assets.master_target(spark, source_dir)
    target = replace(base, spec=replace(base.spec, target="asset_correction_recovery"))
    done, applied = iter(wh.audit_rows(target.name)), []
    for run in schedule(spark, source_dir, "Asset"):
        row = next(done, None) or attempt(apply_run, wh, target, run)
        if row.status == "Succeeded":  # a refused run discards nothing
            for lost in sorted((r for r in applied if r.effective_at > run.effective_at), key=lambda r: (r.effective_at, r.run_id)):
                next(done, None) or attempt(apply_run, wh, target, lost)
        applied.append(run)
    return wh.read(target.name).select(*assets.MASTER_COLUMNS)


ARCHIVED = T.StructType([f for f in assets.ASSET_EXTRACT.fields if f.name != "run_id"])


def restore_asset_stage(spark: SparkSession, source_dir: str, archive: str) -> DataFrame:
    """Restore the asset stage table from dated ORC extracts.

    ``archive`` is the folder under which the schedule's ``file_path`` of every asset run lies. Names and types of
    each file are checked first: a missing extract or column, or one of another type, raises and leaves the previous
    stage table in place. All extracts are then read and written by one job.
    """
    dates = {run.file_path: run.file_date for run in schedule(spark, source_dir, "Asset")}
    extracts = [
        read_orc_extract(spark, f"{archive.rstrip('/')}/{path.lstrip('/')}", ARCHIVED).select(F.lit(date).alias("file_date"), *ARCHIVED.names)
        for path, date in dates.items()
    ]
    wh = Warehouse.for_source(spark, source_dir)
    path = wh.write(reduce(DataFrame.unionAll, extracts), "asset_stage", "archive")
    wh.log(target="asset_stage", run_id=0, object_name="Asset", status="Succeeded", tables={"asset_stage": path})
    return wh.read("asset_stage")


def repair_asset_dimension(spark: SparkSession, source_dir: str, damaged: DataFrame) -> DataFrame:
    """Give an asset dimension its one Unknown row back and publish it in place of the damaged table.

    Rows that claim to be the reserved member under another key go; all others keep every value. Repairing a sound
    table changes nothing. The repaired table is published only if it has exactly one Unknown row.
    """
    spec = assets.DIMENSION
    wh = Warehouse.for_source(spark, source_dir)
    path = wh.write(repair_unknown_member(damaged, spec), "asset_dimension_repair")
    repaired = spark.read.parquet(path)
    counts = Q.collect_counts(repaired.agg(F.count_if(F.col(spec.sk) == -1).alias("unknown"), F.count_if((F.col(spec.sk) != -1) & claims_unknown(spec)).alias("claims")))
    found = [Q.check("unknown_member", 1, counts["unknown"], Q.FATAL), Q.check("reserved_keys", 0, counts["claims"], Q.FATAL)]
    failed = Q.failed_fatal(found)
    wh.log(target="asset_dimension_repair", run_id=0, status="Failed" if failed else "Succeeded", tables={"asset_dimension_repair": path}, checks=found)
    if failed:
        raise LoadFailed("the asset dimension could not be repaired", found)
    return repaired.select(spec.sk, *assets.KEYS, *assets.ATTRIBUTES, *assets.VALIDITY)
