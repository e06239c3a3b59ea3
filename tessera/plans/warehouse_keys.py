"""One registry for the business keys of all tables, whatever their types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.history import consecutive_keys
from tessera.operators.keys import typed_key_hash, typed_keys
from tessera.plans.facts import meter_extract
from tessera.plans.key_reports import require_known_systems
from tessera.plans.loading import _buckets
from tessera.plans.status import status_extract
from tessera.plans.work_orders import work_order_extract
from tessera.sources.extracts import read_table
from tessera.sources.warehouse import Warehouse

REGISTRY = "warehouse_key_registry"


def warehouse_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The business keys in the extracts: work orders, asset statuses, readings, and the days and times of day of readings."""
    at = F.col("reading_at").cast("string")  # the text of a time without zone is the same in every session
    minute = F.concat(F.substring(at, 12, 5), F.lit(":00:000"))
    readings = meter_extract(spark, source_dir).withColumns({"reading_date": F.to_date("reading_at"), "reading_time": minute})
    return reduce(
        DataFrame.unionByName,
        [
            typed_keys(work_order_extract(spark, source_dir), "WorkOrder", "system_code", ["work_order_no"]),
            typed_keys(status_extract(spark, source_dir), "AssetStatus", "asset_source", ["asset_number", "status_code"]),
            typed_keys(readings, "MeterReading", "system_code", ["reading_id"]),
            typed_keys(readings, "MeterDay", "system_code", ["asset_number", "reading_date"]),
            typed_keys(readings, "DaySlot", "system_code", ["meter_type", "reading_time"], times=("reading_time",)),
        ],
    )


def register(wh: Warehouse, keys: DataFrame, systems: DataFrame) -> DataFrame:
    """Append the ``keys`` that the registry lacks, with new master keys, and return the whole registry.

    Each call writes its new keys to a folder of their own, and its audit row lists all folders in force. So a stopped call
    leaves the registry as it was, and one without new keys changes nothing. A key of an unregistered source system raises.
    """
    last = wh.last_commit(REGISTRY)
    folders = dict(last.tables) if last else {}
    if folders:
        known = wh.spark.read.parquet(*folders.values()).select("domain_code", "system_code", "bk")
        keys = keys.join(known, ["domain_code", "system_code", "bk"], "left_anti")
    # written once, as the keys are read several times below; their hashes follow when all shuffles are done
    keys = keys.drop("bk_hash")
    keys = wh.spark.read.schema(keys.schema).parquet(wh.write(keys, f"{REGISTRY}_new"))
    require_known_systems(keys, systems)
    fresh = keys.join(F.broadcast(systems.select("system_code", F.col("system_key").cast("int").alias("system_key"))), "system_code")
    high = last.sk_high if last else 0
    numbered = consecutive_keys(fresh, "master_key", ["domain_code", "system_code", "bk"], high, _buckets(wh))
    path = wh.write(numbered.withColumn("bk_hash", typed_key_hash()), REGISTRY)
    added = wh.spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"), F.max("master_key").alias("high")).first()
    if added.rows or not last:
        folders[f"part_{len(folders)}"] = path
        wh.log(target=REGISTRY, run_id=len(folders), status="Succeeded", new_keys=added.rows, rows_written=added.rows, sk_high=added.high or high, tables=folders)
    return wh.spark.read.parquet(*folders.values())


def warehouse_key_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """A master key for every business key, one row per key column, with the value in the column for its type."""
    keys = register(Warehouse.for_source(spark, source_dir), warehouse_keys(spark, source_dir), read_table(spark, source_dir, "source_systems"))
    return keys.select("domain_code", "system_key", "master_key", F.inline("bk"), "bk_hash").select(
        "domain_code", "system_key", "master_key", "bk_column_name", "bk_int", "bk_string", "bk_date", "bk_time", "bk_hash"
    )
