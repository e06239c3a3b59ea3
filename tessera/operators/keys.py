"""Business keys and master keys.

A master key (MK) identifies one real thing across source systems. The
registry maps ``(domain, system, business key)`` to an MK; it is append-only,
so an allocated MK never changes. Preset rows (keys assigned by hand, some
shared by two systems) seed it; every unseen key gets a fresh positive MK above
all existing ones.

The registry grows and is joined in every run, so these joins shuffle it (``merge``) instead of
gathering it on the driver for a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.hashing import SEPARATOR, bk_hash
from tessera.operators.history import consecutive_keys

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("domain_code", T.StringType(), False),
        T.StructField("system_code", T.StringType(), False),
        T.StructField("business_key", T.StringType(), False),
        T.StructField("bk_hash", T.StringType()),
        T.StructField("master_key", T.LongType(), False),
        T.StructField("preset", T.BooleanType(), False),
        T.StructField("run_id", T.IntegerType()),
    ]
)

REGISTRY_KEY = ["domain_code", "system_code", "business_key"]


def preset_rows(presets: DataFrame, domain: str) -> DataFrame:
    """Registry rows for the hand-assigned keys of one domain (copies once)."""
    return (
        presets.filter(F.col("domain_code") == domain)
        .select("domain_code", "system_code", "business_key", "master_key")
        .distinct()
        .select(
            "domain_code",
            "system_code",
            "business_key",
            bk_hash(F.col("system_code"), F.col("business_key")).alias("bk_hash"),
            F.col("master_key").cast("long"),
            F.lit(True).alias("preset"),
            F.lit(None).cast("int").alias("run_id"),
        )
    )


def new_master_keys(registry: DataFrame, keys: DataFrame, domain: str, after: int, buckets: int) -> DataFrame:
    """Registry rows for the keys of ``keys`` (system_code, business_key) that
    the registry lacks, numbered above ``after``, with the first ``run_id`` if ``keys`` has that column."""
    run = F.min("run_id") if "run_id" in keys.columns else F.max(F.lit(None))
    wanted = keys.filter(F.col("business_key").isNotNull()).groupBy("system_code", "business_key").agg(run.cast("int").alias("run_id"))
    known = registry.filter(F.col("domain_code") == domain).select("system_code", "business_key")
    unseen = wanted.join(known.hint("merge"), ["system_code", "business_key"], "left_anti")
    numbered = consecutive_keys(unseen, "master_key", ["system_code", "business_key"], after, buckets)
    return numbered.select(
        F.lit(domain).alias("domain_code"),
        "system_code",
        "business_key",
        bk_hash(F.col("system_code"), F.col("business_key")).alias("bk_hash"),
        F.col("master_key").cast("long"),
        F.lit(False).alias("preset"),
        "run_id",
    )


def resolve_master_keys(df: DataFrame, registry: DataFrame, domain: str, system: str, key: str, mk_name: str) -> DataFrame:
    """Attach the MK of each row's (system, key); NULL when unregistered."""
    reg = registry.filter(F.col("domain_code") == domain).select(
        F.col("system_code").alias("_mk_system"), F.col("business_key").alias("_mk_key"), F.col("master_key").alias(mk_name)
    )
    sys_col = F.col(system) if isinstance(system, str) else system
    return df.join(reg.hint("merge"), (sys_col == F.col("_mk_system")) & (F.col(key) == F.col("_mk_key")), "left").drop("_mk_system", "_mk_key")


def business_key_rows(rows: DataFrame, systems: DataFrame, domain: str, mk_column: str, bk_column: str) -> DataFrame:
    """One row per distinct (system_key, business key), typed and hashed."""
    joined = rows.filter(F.col(bk_column).isNotNull()).select("system_code", bk_column).distinct().join(
        systems.select("system_code", "system_key"), "system_code"
    )
    return joined.select(
        F.col("system_key").cast("int"),
        F.lit(domain).alias("domain_code"),
        F.lit(mk_column).alias("mk_column_name"),
        F.lit(bk_column).alias("bk_column_name"),
        F.col(bk_column).alias("bk_string"),
        bk_hash(F.col("system_code"), F.col(bk_column)).alias("bk_hash"),
    )


#: Column of a typed business key that holds a value, by the value's type. Times of day are texts marked by the caller.
BK_COLUMNS = {"bk_int": "bigint", "bk_string": "string", "bk_date": "date", "bk_time": "string"}


def typed_keys(rows: DataFrame, domain: str, system: str, columns: list[str], times: tuple[str, ...] = ()) -> DataFrame:
    """The distinct business keys of any table: one row per key, with its values in the array ``bk``.

    Each value stands in the field for its type (``bk_int``, ``bk_string``, ``bk_date``; ``bk_time`` for the columns in
    ``times``, texts like ``07:30:00:000``). A row with a NULL key column has no key. ``bk_hash`` covers the system code and all
    values.
    """
    kinds = {}
    for c in columns:
        dtype = rows.schema[c].dataType
        kinds[c] = "bk_time" if c in times else "bk_int" if isinstance(dtype, T.IntegralType) else "bk_date" if isinstance(dtype, T.DateType) else "bk_string"
        if kinds[c] == "bk_string" and not isinstance(dtype, T.StringType):
            raise TypeError(f"key column {c} is {dtype.simpleString()}")
    keys = rows.select(F.col(system).alias("system_code"), *columns).dropna().distinct()
    values = [
        F.struct(F.lit(c).alias("bk_column_name"), *[(F.col(c) if kinds[c] == kind else F.lit(None)).cast(dtype).alias(kind) for kind, dtype in BK_COLUMNS.items()])
        for c in columns
    ]
    return keys.select(F.lit(domain).alias("domain_code"), "system_code", F.array(*values).alias("bk")).withColumn("bk_hash", typed_key_hash())


def typed_key_hash() -> Column:
    """The hash of a row of :func:`typed_keys`, from its system code and values."""
    texts = F.transform("bk", lambda value: F.coalesce(*[value[kind].cast("string") for kind in BK_COLUMNS]))
    return F.upper(F.substring(F.sha2(F.encode(F.concat_ws(SEPARATOR, "system_code", texts), "UTF-16LE"), 256), 1, 40))
