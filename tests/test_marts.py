"""Marts, recovery jobs and reference reports against plain-Python restatements of their rules."""

import datetime as dt
import hashlib
from collections import defaultdict

import pytest
from brute import half_up, rows, runs_of, scd2
from pyspark.sql import functions as F

from tessera.plans import assets, recovery, reference_reports
from tessera.sources.extracts import SchemaMismatch, schedule
from tessera.sources.warehouse import Warehouse


def test_correction_recovery_equals_loading_by_effective_time(spark, sf0001):
    batches = defaultdict(list)
    for r in rows(f"{sf0001}/asset_snapshots.parquet"):
        batches[r["run_id"]].append(r | {"capacity": half_up(r["capacity"])})
    runs = sorted(runs_of(sf0001, "Asset"), key=lambda r: (r["effective_at"], r["run_id"]))
    want = scd2(runs, batches, lambda r: (r["system_code"], r["asset_number"]), lambda r: tuple(r[a] for a in assets.ATTRIBUTES))
    found = recovery.asset_correction_recovery(spark, sf0001).filter("asset_sk <> -1").collect()
    got = {((r.system_code, r.asset_number), tuple(r[a] for a in assets.ATTRIBUTES), r.dw_version, r.dw_start_date, r.dw_end_date, r.dw_is_current, r.dw_is_deleted) for r in found}
    assert got == {(v["key"], v["attrs"], v["version"], v["start"], v["end"], v["current"], v["deleted"]) for v in want}
    assert len({r.asset_sk for r in found}) == len(found) == len(want)


def test_repair_restores_the_unknown_row(spark, sf0001):
    sound = assets.asset_dimension(spark, sf0001)
    as_set = lambda df: sorted(repr(tuple(r)) for r in df.select(sound.columns).collect())
    other = sound.where("asset_key <> -1")
    claims = sound.limit(1).withColumns({"asset_key": F.lit(10**9).cast("long"), "asset_number": F.lit("-1")})
    moved = sound.where("asset_key = -1").withColumn("asset_key", F.lit(10**9 + 1).cast("long"))
    for table in (sound, other, other.unionByName(claims).unionByName(moved)):
        assert as_set(recovery.repair_asset_dimension(spark, sf0001, table)) == as_set(sound)


def test_stage_restored_from_archive_or_left_in_place(spark, sf0001, tmp_path):
    extract, runs = assets.asset_extract(spark, sf0001), schedule(spark, sf0001, "Asset")
    kept = {run.file_path: run for run in runs}
    for path, run in kept.items():
        extract.where(F.col("run_id") == run.run_id).drop("run_id").coalesce(1).write.orc(f"{tmp_path}/{path.lstrip('/')}")
    want = extract.where(F.col("run_id").isin([r.run_id for r in kept.values()]))
    got = recovery.restore_asset_stage(spark, sf0001, str(tmp_path))
    assert got.count() == want.count() and got.drop("file_date").exceptAll(want.drop("run_id")).isEmpty()
    before = Warehouse.for_source(spark, sf0001).published("asset_stage")
    # one more file in an extract, without a column that the others have
    extract.limit(1).drop("run_id", "capacity").coalesce(1).write.mode("append").orc(f"{tmp_path}/{runs[0].file_path.lstrip('/')}")
    with pytest.raises(SchemaMismatch):
        recovery.restore_asset_stage(spark, sf0001, str(tmp_path))
    assert Warehouse.for_source(spark, sf0001).published("asset_stage") == before


def test_orphan_references(spark, sf0001):
    known = {(r["system_code"], r["asset_number"]) for r in rows(f"{sf0001}/asset_snapshots.parquet")}
    want = defaultdict(list)
    for table, system, number in reference_reports.ASSET_REFERENCES:
        for r in rows(f"{sf0001}/{table}.parquet"):
            if r[number] is not None and (r[system], r[number]) not in known:
                want[table, number, r[system], r[number]].append(r["run_id"])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in reference_reports.orphan_asset_references(spark, sf0001).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}


def test_reading_business_keys(spark, sf0001):
    systems = {r["system_code"]: r["system_key"] for r in rows(f"{sf0001}/source_systems.parquet")}
    digest = lambda *parts: hashlib.sha256("~".join(map(str, parts)).encode("utf-16-le")).hexdigest()[:40].upper()
    want = set()
    for r in rows(f"{sf0001}/meter_readings.parquet"):
        system = r["system_code"]
        want.add((systems[system], "MeterReading", "reading_id", r["reading_id"], None, None, digest(system, r["reading_id"])))
        if r["asset_number"] is not None:
            at = r["reading_at"].replace(microsecond=r["reading_at"].microsecond // 1000 * 1000)
            own = digest(system, r["asset_number"], r["meter_type"], at.isoformat(" ", "milliseconds"))
            want |= {(systems[system], "MeterSlot", c, None, r[c], None, own) for c in ("asset_number", "meter_type")}
            want.add((systems[system], "MeterSlot", "reading_at", None, None, at, own))
    got = [tuple(r) for r in reference_reports.reading_business_keys(spark, sf0001).collect()]
    assert set(got) == want and len(got) == len(want)


def test_site_drift(spark, sf0001):
    batches = defaultdict(set)
    for r in rows(f"{sf0001}/site_codes.parquet"):
        batches[r["run_id"]].add(tuple(r.values()))
    names = list(rows(f"{sf0001}/site_codes.parquet")[0])
    at = names.index("site_code")
    sound = {k: {r[at]: dict(zip(names, r, strict=True)) for r in v} for k, v in sorted(batches.items()) if len({r[at] for r in v} - {None}) == len(v)}
    first = min(sound)
    want = set()
    for run, batch in sound.items():
        for code in batch.keys() & sound[first].keys() if run != first else ():
            for c in names:
                a, b = sound[first][code][c], batch[code][c]
                if c != "run_id" and a != b:
                    text = lambda v: None if v is None else str(v)
                    want.add((run, code, c, None, None, a, b) if c in reference_reports.SITE_NUMBERS else (run, code, c, text(a), text(b), None, None))
    assert {tuple(r) for r in reference_reports.site_static_dimension_drift(spark, sf0001).collect()} == want and want
