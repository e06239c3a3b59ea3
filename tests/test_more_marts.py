"""Key registry, site marts, inferred assets, milestones and externally keyed assets against plain-Python restatements."""

import datetime as dt
import decimal
import hashlib
from collections import defaultdict

from brute import  rows, runs_of, scd2

from tessera.operators.keys import typed_keys
from tessera.plans import assets, warehouse_keys
from tessera.sources.extracts import read_table
from tessera.sources.warehouse import Warehouse


def test_typed_keys_of_all_tables(spark, sf0001):
    systems = {r["system_code"]: r["system_key"] for r in rows(f"{sf0001}/source_systems.parquet")}
    want = {}

    def key(domain, system, **values):
        if None not in values.values():
            texts = [system, *map(str, (v[1] for v in values.values()))]
            digest = hashlib.sha256("~".join(texts).encode("utf-16-le")).hexdigest()[:40].upper()
            for name, (kind, value) in values.items():
                want[domain, digest, name] = (systems[system], *(value if kind == k else None for k in ("int", "string", "date", "time")))

    text = lambda v: None if v is None else ("string", v)
    for r in rows(f"{sf0001}/work_orders.parquet"):
        key("WorkOrder", r["system_code"], work_order_no=text(r["work_order_no"]))
    for r in rows(f"{sf0001}/asset_status_snapshots.parquet"):
        key("AssetStatus", r["asset_source"], asset_number=text(r["asset_number"]), status_code=text(r["status_code"]))
    for r in rows(f"{sf0001}/meter_readings.parquet"):
        at = r["reading_at"]
        key("MeterReading", r["system_code"], reading_id=("int", r["reading_id"]))
        key("MeterDay", r["system_code"], asset_number=text(r["asset_number"]), reading_date=at and ("date", at.date()))
        key("DaySlot", r["system_code"], meter_type=text(r["meter_type"]), reading_time=at and ("time", f"{at:%H:%M}:00:000"))
    found = warehouse_keys.warehouse_key_registry(spark, sf0001).collect()
    assert {(r.domain_code, r.bk_hash, r.bk_column_name): (r.system_key, r.bk_int, r.bk_string, r.bk_date, r.bk_time) for r in found} == want and len(found) == len(want)
    numbers = {(r.domain_code, r.bk_hash): r.master_key for r in found}
    assert sorted(numbers.values()) == list(range(1, len(numbers) + 1))


def test_registry_appends_only_new_keys(spark, tmp_path):
    wh, systems = Warehouse(spark, str(tmp_path)), spark.createDataFrame([("EAM", 2)], "system_code string, system_key int")
    keys = lambda *kinds: typed_keys(spark.createDataFrame([("EAM", k, "00:15:00:000") for k in kinds], "system string, kind string, time string"), "Slot", "system", ["kind", "time"], times=("time",))
    as_set = lambda df: {(r.bk[0].bk_string, r.master_key, r.bk_hash) for r in df.collect()}
    first = as_set(warehouse_keys.register(wh, keys("ENERGY", "FLOW", None, "FLOW"), systems))
    assert ("ENERGY", "973E201C904AD427CCF4D722A97FB191645535B2") in {(k, h) for k, _, h in first} and {n for _, n, _ in first} == {1, 2}
    assert as_set(warehouse_keys.register(wh, keys("FLOW"), systems)) == first and len(wh.audit_rows()) == 1
    more = as_set(warehouse_keys.register(wh, keys("FLOW", "HEAT"), systems))
    assert first < more and {(k, n) for k, n, _ in more - first} == {("HEAT", 3)}


def test_dimension_with_keys_of_its_source(spark, sf0001):
    batches = defaultdict(list)
    for r in rows(f"{sf0001}/asset_mart_extracts.parquet"):
        batches[r["run_id"]].append(r)
    columns = ("asset_key", *assets.MART_ATTRIBUTES)
    versions = scd2(runs_of(sf0001, "Asset"), batches, lambda r: (r["system_code"], r["asset_number"]), lambda r: tuple(r[c] for c in columns))
    want = {(v["attrs"][0], *v["key"], *v["attrs"][1:], v["version"], v["start"], v["end"], v["current"], v["deleted"]) for v in versions}
    found = [tuple(r) for r in assets.asset_dimension_external_key(spark, sf0001).collect()]
    assert set(found) == want and len(found) == len(want) and sum(r[0] == -1 for r in found) == 1
