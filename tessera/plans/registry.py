"""The master-key registry kept in the warehouse (append-only)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import REGISTRY_KEY, REGISTRY_SCHEMA, new_master_keys, preset_rows
from tessera.sources.warehouse import Warehouse

REGISTRY = "mk_registry"


def registry(wh: Warehouse) -> DataFrame:
    return wh.read_appended(REGISTRY, REGISTRY_SCHEMA)


def allocate(wh: Warehouse, presets: DataFrame, keys: DataFrame, domain: str) -> None:
    """Append the domain's presets and the ``keys`` that the registry lacks, in one write.

    Presets may be added at any time. One for a key that is already allocated changes nothing; one whose
    master key was allocated to another key raises, as the two would become one thing. New master keys lie
    above all presets, also those of other domains. The registry is written before the load that needs it,
    so keys allocated for a load that later fails are kept. With a column ``run_id`` in ``keys``, the registry
    names the first run that sent each key.
    """
    known = registry(wh)
    seeded = preset_rows(presets, domain).join(known.select(*REGISTRY_KEY).hint("merge"), REGISTRY_KEY, "left_anti").select(*known.columns)
    no, yes = F.lit(False), F.lit(True)
    used = (
        known.select("master_key", (~F.col("preset")).alias("allocated"), no.alias("coming"))
        .unionAll(seeded.select("master_key", no, yes))
        .unionAll(presets.select(F.col("master_key").cast("long"), no, no))
    )
    per_key = used.groupBy("master_key").agg((F.max("allocated") & F.max("coming")).alias("clash"))
    stats = per_key.agg(F.max("master_key").alias("high"), F.count_if("clash").alias("clashes")).first()
    if stats.clashes:
        raise ValueError(f"{stats.clashes} preset master keys of {domain} are already allocated to other business keys")
    buckets = max(1, int(wh.spark.conf.get("spark.sql.shuffle.partitions", "200")))
    fresh = new_master_keys(known.unionAll(seeded), keys, domain, int(stats.high or 0), buckets)
    wh.append(seeded.unionAll(fresh), REGISTRY)
