"""Assets across systems and over time: the best record of each asset, matches between systems, and a feed of changes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import END_OF_TIME, ts_lit
from tessera.operators.matching import match_records
from tessera.plans.assets import ATTRIBUTES, KEYS, master_versions
from tessera.plans.key_reports import registry_for_assets
from tessera.sources.extracts import read_table, require_schema

REGISTER = T.StructType(
    [
        T.StructField("system_code", T.StringType()),
        T.StructField("asset_number", T.StringType()),
        T.StructField("asset_name", T.StringType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("capacity", T.DoubleType()),
        T.StructField("commissioned_on", T.DateType()),
    ]
)
DESCRIPTION = ("asset_name", "site_code", "capacity", "commissioned_on")


def current_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open, not deleted versions of the asset master, without the Unknown row."""
    return master_versions(spark, source_dir).filter((F.col("asset_sk") != -1) & (F.col("dw_end_date") == ts_lit(END_OF_TIME)) & ~F.col("dw_is_deleted"))


def registered_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct descriptions of assets in the registers of further systems."""
    return require_schema(read_table(spark, source_dir, "asset_registers"), REGISTER).distinct().withColumn("capacity", F.col("capacity").cast("decimal(20,4)"))


def shared_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master keys assigned to assets by hand."""
    presets = read_table(spark, source_dir, "master_key_presets").filter("domain_code = 'Asset'")
    return presets.select("system_code", F.col("business_key").alias("asset_number"), F.col("master_key").cast("long").alias("master_key")).distinct()


def asset_golden_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per asset from all that the systems say about it.

    Records with the same key, or with keys that share a master key, describe one asset. Each value comes from the first
    record that has it, systems being ranked by their key in ``source_systems``. Everything is one aggregation.
    """
    current = current_assets(spark, source_dir).select(*KEYS, *DESCRIPTION, F.lit(0).alias("kind"))
    records = current.unionByName(registered_assets(spark, source_dir).withColumn("kind", F.lit(1)))
    systems = F.broadcast(read_table(spark, source_dir, "source_systems").select("system_code", F.col("system_key").alias("rank")))
    records = records.join(systems, "system_code", "left").join(shared_keys(spark, source_dir), list(KEYS), "left")
    # the description itself decides between records of one system that differ
    order = F.struct(F.col("rank").isNull().alias("unlisted"), "rank", *KEYS, "kind", *DESCRIPTION)
    own = F.when(F.col("master_key").isNull(), F.struct(*KEYS))
    best = records.groupBy("master_key", own.alias("own")).agg(
        F.min(order).alias("first"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in DESCRIPTION],
        F.sort_array(F.collect_set("system_code")).alias("systems"),
        F.count(F.lit(1)).alias("records"),
    )
    return best.select("first.system_code", "first.asset_number", *DESCRIPTION, "systems", "records")


def asset_change_feed(spark: SparkSession, source_dir: str, since: _dt.datetime = _dt.datetime(2024, 3, 20), until: _dt.datetime = _dt.datetime(2024, 6, 30)) -> DataFrame:
    """Net changes of the asset master between two moments, as a system synchronised at ``since`` needs them.

    Inserted and updated assets carry their values at ``until``. Versions valid at both moments can't have changed, so only the
    others are shuffled.
    """
    valid = lambda at: (F.col("dw_start_date") <= ts_lit(at)) & (F.col("dw_end_date") >= ts_lit(at))
    rows = master_versions(spark, source_dir).filter(F.col("asset_sk") != -1).withColumns({"_old": valid(since), "_new": valid(until)}).filter("_old <> _new")
    values = F.struct(*ATTRIBUTES)
    pairs = rows.groupBy(*KEYS).agg(F.max(F.when(F.col("_old"), values)).alias("old"), F.max(F.when(F.col("_new"), values)).alias("new"))
    differing = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in sorted(ATTRIBUTES)]))
    change = F.when(F.col("old").isNull(), "I").when(F.col("new").isNull(), "D").when(F.size(differing) > 0, "U")
    return pairs.withColumn("change_type", change).filter("change_type IS NOT NULL").select(
        *KEYS, "change_type", F.when(F.col("change_type") == "U", differing).alias("changed_columns"), *[F.col("new")[c].alias(c) for c in ATTRIBUTES]
    )


def cross_system_asset_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register entries that describe an asset of the asset master, and the master key that both should share.

    What a match looks like is learned from the master keys shared by hand (see :mod:`tessera.operators.matching`). These
    matches are returned too, marked ``preset``.
    """
    assets = current_assets(spark, source_dir).select(*KEYS, *DESCRIPTION)
    registered = registered_assets(spark, source_dir).dropDuplicates(list(KEYS))
    keys = shared_keys(spark, source_dir)
    side = lambda name: keys.select("master_key", F.struct(*KEYS).alias(name))
    known = side("left").join(side("right"), "master_key").filter("left.system_code <> right.system_code").select("left", "right")
    master = registry_for_assets(spark, source_dir).select(F.struct("system_code", F.col("business_key").alias("asset_number")).alias("left"), "master_key")
    matches = match_records(assets, registered, known).join(master, "left", "left")
    return matches.select(
        "master_key",
        *[F.col("left")[k].alias(k) for k in KEYS],
        *[F.col("right")[k].alias(f"matched_{k}") for k in KEYS],
        "probability",
        F.col("known").alias("preset"),
    )
