"""Asset hierarchy: ancestors of every asset and capacity roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import END_OF_TIME, ts_lit
from tessera.operators.hierarchy import transitive_closure
from tessera.plans.links import link_extract
from tessera.sources.extracts import schedule
from tessera.sources.warehouse import work_root


def latest_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct links of the last hierarchy run, without NULL parents or self links."""
    run = schedule(spark, source_dir, "AssetLink")[-1]
    links = link_extract(spark, source_dir).filter(F.col("run_id") == run.run_id)
    return links.filter(F.col("parent_asset_number").isNotNull() & (F.col("parent_asset_number") != F.col("child_asset_number"))).select(
        "system_code", "child_asset_number", "parent_asset_number"
    ).distinct()


def asset_hierarchy_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ancestor of every asset, with the fewest edges to reach it."""
    work_root(spark)
    closure = transitive_closure(latest_links(spark, source_dir), "system_code", "child_asset_number", "parent_asset_number")
    return closure.select("system_code", F.col("node").alias("asset_number"), F.col("ancestor").alias("ancestor_number"), F.col("depth").cast("int"))


def hierarchy_capacity_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Asset count and capacity of every current asset's subtree.

    A subtree is the asset plus every current asset of its system that has it
    as an ancestor, each counted once (cycles included); NULL capacity counts
    as 0. Aggregation is partial per task, so a root with a very large subtree
    does not gather its members into one task.
    """
    from tessera.plans.assets import master_versions

    current = master_versions(spark, source_dir).filter(
        (F.col("dw_end_date") == ts_lit(END_OF_TIME)) & ~F.col("dw_is_deleted") & (F.col("asset_sk") != -1)
    ).select("system_code", "asset_number", "capacity")
    closure = asset_hierarchy_closure(spark, source_dir)
    members = closure.select("system_code", F.col("ancestor_number").alias("root"), F.col("asset_number").alias("member")).unionByName(
        current.select("system_code", F.col("asset_number").alias("root"), F.col("asset_number").alias("member"))
    ).distinct()
    roots = current.select("system_code", F.col("asset_number").alias("root"))
    valued = members.join(roots, ["system_code", "root"], "left_semi").join(
        current.select("system_code", F.col("asset_number").alias("member"), "capacity"), ["system_code", "member"]
    )
    return valued.groupBy("system_code", F.col("root").alias("asset_number")).agg(
        F.count(F.lit(1)).alias("subtree_assets"),
        F.sum(F.coalesce(F.col("capacity"), F.lit(0))).cast("decimal(30,4)").alias("subtree_capacity"),
    )
