"""Loads against plain-Python restatements of their rules."""

import datetime as dt

from brute import  rows, runs_of

from tessera.plans import assets, facts


def batches_of(path, fix=None):
    out = {}
    for r in rows(path):
        r = dict(r)
        if fix:
            fix(r)
        out.setdefault(r["run_id"], []).append(r)
    return out


def version_set(versions):
    return {(v["key"], v["attrs"], v["version"], v["start"], v["end"], v["current"], v["deleted"]) for v in versions}


def test_meter_fact_matches_brute_force(spark, sf001):
    attrs = ["reading_id", "system_code", "asset_number", "meter_type", "reading_at", "reading_value", "unit", "quality_code"]
    fact = []
    batches = batches_of(f"{sf001}/meter_readings.parquet")
    for run in runs_of(sf001, "MeterReading"):
        batch, seen, bad = {}, set(), False
        for r in batches.get(run["run_id"], []):
            a = tuple(r[c] for c in attrs)
            if a in seen:
                continue
            seen.add(a)
            if r["reading_id"] is None or r["reading_id"] in batch:
                bad = True
            batch[r["reading_id"]] = a
        if bad:
            continue
        live = {f["attrs"][0]: f for f in fact if not f["deleted"]}
        for k, a in batch.items():
            cur = live.get(k)
            if cur is not None and cur["attrs"] == a:
                continue
            if cur is not None:
                fact.remove(cur)
            fact.append({"attrs": a, "deleted": False, "session": run["session_no"]})
        if run["mode"] in ("Initial", "Full"):
            for k, cur in live.items():
                if k not in batch:
                    cur["deleted"] = True
    want = sorted((f["attrs"], f["deleted"], f["session"]) for f in fact)
    df = facts.meter_reading_fact(spark, sf001)
    got = sorted((tuple(r[c] for c in attrs), r.dw_is_deleted, r.dw_session_no) for r in df.collect())
    assert got == want
    sks = [r.fact_sk for r in df.collect()]
    assert len(set(sks)) == len(sks) and min(sks) > 0


def test_master_key_layouts_agree_and_honour_presets(spark, sf001):
    single = assets.asset_master_key_history(spark, sf001).collect()
    pair = assets.asset_master_key_pair(spark, sf001).collect()
    plain = assets.asset_master_history(spark, sf001).collect()
    key = lambda r: (r.system_code, r.asset_number, r.dw_version, r.dw_start_date)
    assert {key(r) for r in single} == {key(r) for r in pair} == {key(r) for r in plain}
    presets = {(p["system_code"], p["business_key"]): p["master_key"] for p in rows(f"{sf001}/master_key_presets.parquet") if p["domain_code"] == "Asset"}
    mk = {}
    for r in single:
        if r.asset_mk != -1:
            mk.setdefault((r.system_code, r.asset_number), set()).add(r.asset_mk)
            if (r.system_code, r.asset_number) in presets:
                assert r.asset_mk == presets[(r.system_code, r.asset_number)]
    assert all(len(v) == 1 for v in mk.values())
    assert len({next(iter(v)) for k, v in mk.items() if k not in presets}) == len([k for k in mk if k not in presets])


def test_pair_as_of_equals_snapshot(spark, sf001):
    at = dt.datetime(2024, 4, 15, 12)
    a = {(r.system_code, r.asset_number, r.dw_version) for r in assets.asset_pair_as_of(spark, sf001, at).collect()}
    b = {(r.system_code, r.asset_number, r.dw_version) for r in assets.asset_snapshot_as_of(spark, sf001, at).collect()}
    assert a == b
