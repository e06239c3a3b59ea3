"""The registry of typed keys."""

import hashlib

from tessera.operators.keys import typed_keys
from tessera.plans.warehouse_keys import REGISTRY, register
from tessera.sources.warehouse import Warehouse


def test_hashes_are_added_after_the_keys_are_numbered(spark, tmp_path):
    rows = spark.createDataFrame([("S", 7, "a"), ("S", 8, "b"), ("S", 8, "b")], "system_code string, n int, t string")
    systems = spark.createDataFrame([("S", 1)], "system_code string, system_key int")
    wh = Warehouse(spark, str(tmp_path))
    found = register(wh, typed_keys(rows, "D", "system_code", ["n", "t"]), systems).collect()
    want = lambda text: hashlib.sha256(text.encode("utf-16-le")).hexdigest()[:40].upper()
    assert {r.bk_hash for r in found} == {want("S~7~a"), want("S~8~b")} and sorted(r.master_key for r in found) == [1, 2]
    assert "bk_hash" not in spark.read.parquet(f"{wh.root}/{REGISTRY}_new/*").columns
