"""Jobs that look versions up at a time, against plain-Python results."""

import datetime as dt
from collections import Counter

import pytest
from brute import SECOND, half_up, rows, runs_of, scd2

from tessera.plans import assets, facts

ASSET = ("asset_name", "asset_class", "site_code", "parent_asset_number", "capacity", "purchase_cost", "commissioned_on", "is_active", "row_guid")
ORDER = ("asset_number", "order_status", "priority", "description", "opened_at", "closed_at", "cost_amount", "labour_hours")
LINK = ("parent_asset_number", "link_type", "share_pct", "linked_at")


def batches(path, rounded):
    found = {}
    for r in rows(path):
        found.setdefault(r["run_id"], []).append(r | {rounded: half_up(r[rounded])})
    return found


def history(folder, name, table, keys, attributes, rounded, before=None):
    """Versions of ``table`` after its runs, or those executed before run ``before``."""
    runs = [r for r in runs_of(folder, name) if before is None or r["run_id"] < before]
    return scd2(runs, batches(f"{folder}/{table}.parquet", rounded), lambda r: tuple(r[k] for k in keys), lambda r: tuple(r[a] for a in attributes))


def asset_history(folder, before=None):
    return history(folder, "Asset", "asset_snapshots", ("system_code", "asset_number"), ASSET, "capacity", before)


def finder(versions):
    """Function that gives the version of a key at a time, or None."""
    by_key = {}
    for v in versions:
        by_key.setdefault(v["key"], []).append(v)
    return lambda key, at: next((v for v in by_key.get(key, ()) if at is not None and v["start"] <= at <= v["end"]), None)


@pytest.fixture(scope="module")
def asset_at(sf001):
    return finder(asset_history(sf001))


@pytest.fixture(scope="module")
def orders(sf001):
    return history(sf001, "WorkOrder", "work_orders", ("system_code", "work_order_no"), ORDER, "labour_hours")


def test_meter_readings_take_the_asset_version_of_their_time(spark, sf001, asset_at):
    want = Counter()
    for r in rows(f"{sf001}/meter_readings.parquet"):
        v = asset_at((r["system_code"], r["asset_number"]), r["reading_at"] and r["reading_at"].replace(microsecond=0))
        want[r["reading_id"], r["run_id"], r["reading_at"], v and v["version"], v and v["attrs"][2]] += 1
    assert Counter(map(tuple, facts.meter_readings_asset_as_of(spark, sf001).collect())) == want


def test_changes_of_one_run(spark, sf001):
    h = dt.datetime(2024, 4, 1)
    run = next(r for r in runs_of(sf001, "Asset") if r["effective_at"] == h)
    before = [v for v in asset_history(sf001, run["run_id"]) if v["start"] < h]
    live = {v["key"]: v["attrs"] for v in before if v["end"] >= h - SECOND}
    last = {v["key"]: v["version"] for v in sorted(before, key=lambda v: v["version"])}
    batch = {(r["system_code"], r["asset_number"]): tuple(r[a] for a in ASSET) for r in batches(f"{sf001}/asset_snapshots.parquet", "capacity")[run["run_id"]]}
    want = {(*k, "Delete", None) for k in live.keys() - batch.keys()}
    for k, a in batch.items():
        change = "New" if k not in live else "Skip" if live[k] == a else "Update"
        want.add((*k, change, None if change == "Skip" else last.get(k, 0) + 1))
    assert set(map(tuple, assets.asset_change_rows(spark, sf001).collect())) == want
