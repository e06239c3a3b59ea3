"""Reports on keys and references: assets that nothing delivered, typed keys of readings, ignored site changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.assets import asset_extract
from tessera.plans.facts import meter_extract
from tessera.plans.key_reports import require_known_systems
from tessera.plans.sites import site_extract
from tessera.sources.extracts import read_table

#: Columns that refer to an asset: table, column of the system, column of the asset number.
ASSET_REFERENCES = (
    ("asset_status_snapshots", "asset_source", "asset_number"),
    ("asset_links", "system_code", "parent_asset_number"),
    ("asset_links", "system_code", "child_asset_number"),
    ("work_orders", "system_code", "asset_number"),
    ("meter_readings", "system_code", "asset_number"),
)


def orphan_asset_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assets that other extracts refer to, but that no asset extract ever delivered.

    References are counted per asset before they are compared, so that only distinct ones are joined.
    """

    def references(table: str, system: str, number: str) -> DataFrame:
        rows = read_table(spark, source_dir, table).where(F.col(number).isNotNull())
        return rows.groupBy(F.lit(table).alias("table_name"), F.lit(number).alias("column_name"), F.col(system).alias("system_code"), F.col(number).alias("asset_number")).agg(
            F.count(F.lit(1)).alias("reference_rows"), F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id")
        )

    known = asset_extract(spark, source_dir).select("system_code", "asset_number").distinct()
    found = reduce(DataFrame.unionAll, (references(*r) for r in ASSET_REFERENCES))
    return found.join(known, ["system_code", "asset_number"], "left_anti").select(
        "table_name", "column_name", "system_code", "asset_number", "reference_rows", "first_run_id", "last_run_id"
    )


def reading_business_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys of meter readings, one row per key column, typed and hashed.

    A reading is known by its id (``MeterReading``) and by asset, meter type and time to the millisecond
    (``MeterSlot``). An unregistered source system fails the job.
    """
    readings, systems = meter_extract(spark, source_dir), read_table(spark, source_dir, "source_systems")
    require_known_systems(readings, systems)
    time = F.expr("CAST(reading_at AS STRING)")  # exact in every time zone; a whole second has no fraction
    time = F.rpad(F.when(time.contains("."), time).otherwise(F.concat(time, F.lit("."))), 23, "0")

    def keys(domain: str, columns: dict[str, str]) -> DataFrame:
        rows = readings.withColumn("time", time).select("system_code", *columns.values()).dropna().distinct()
        text = F.concat_ws("~", "system_code", *(F.col(c).cast("string") for c in columns.values()))
        value = lambda name, column: F.struct(
            F.lit(name).alias("bk_column_name"),
            (F.col(column) if column == "reading_id" else F.lit(None)).cast("long").alias("bk_int"),
            (F.col(column) if column not in ("reading_id", "time") else F.lit(None)).cast("string").alias("bk_string"),
            (F.col(column) if column == "time" else F.lit(None)).cast("timestamp_ntz").alias("bk_date_time"),
        )
        hashed = rows.withColumn("bk_hash", F.upper(F.substring(F.sha2(F.encode(text, "UTF-16LE"), 256), 1, 40)))
        return hashed.select("system_code", F.lit(domain).alias("domain_code"), "bk_hash", F.inline(F.array(*(value(*c) for c in columns.items()))))

    both = keys("MeterReading", {"reading_id": "reading_id"}).unionAll(keys("MeterSlot", {"asset_number": "asset_number", "meter_type": "meter_type", "reading_at": "time"}))
    return both.join(systems.select("system_code", "system_key"), "system_code").select(
        F.col("system_key").cast("int"), "domain_code", "bk_column_name", "bk_int", "bk_string", "bk_date_time", "bk_hash"
    )


SITE_TEXTS, SITE_NUMBERS = ("site_name", "region_code", "country_code", "opened_on"), ("latitude", "capacity_mw")


def site_static_dimension_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differences that a never-changing site dimension ignores: one row per later run, site and column.

    The first sound run fills the dimension. Runs with a NULL key, or a key on two different rows, count for nothing.
    """
    runs = read_table(spark, source_dir, "load_runs").where("object_name = 'Site'").select("run_id")
    rows = site_extract(spark, source_dir).distinct().join(runs, "run_id", "left_semi")
    sound = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("site_code").alias("keys")).where("n = keys").select("run_id")
    first = sound.agg(F.min("run_id")).first()[0]
    values = F.array(
        *(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text"), F.lit(None).cast("double").alias("number")) for c in SITE_TEXTS),
        *(F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number")) for c in SITE_NUMBERS),
    )
    cells = rows.select("run_id", "site_code", F.inline(values))
    dimension = cells.where(F.col("run_id") == first).select("site_code", "column_name", F.col("text").alias("dimension_text"), F.col("number").alias("dimension_number"))
    later = cells.where(F.col("run_id") > first).join(sound, "run_id", "left_semi").withColumnsRenamed({"text": "ignored_text", "number": "ignored_number"})
    differ = later.join(dimension, ["site_code", "column_name"]).where("NOT (dimension_text <=> ignored_text AND dimension_number <=> ignored_number)")
    return differ.select("run_id", "site_code", "column_name", "dimension_text", "ignored_text", "dimension_number", "ignored_number")
