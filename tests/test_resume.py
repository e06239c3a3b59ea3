"""Loads across applications, in streams and with limits."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tessera.plans import assets, facts, registry
from tessera.plans.loading import apply_run, load_runs
from tessera.sources import extracts, warehouse
from tessera.sources.warehouse import LoadFailed, Warehouse


def test_lasting_warehouse_resumes_in_a_new_application(spark, sf0001, tmp_path, monkeypatch):
    spark.conf.set(warehouse.LASTING, str(tmp_path))
    try:
        target = assets.master_target(spark, sf0001)
        runs = extracts.schedule(spark, sf0001, "Asset")
        load_runs(Warehouse.for_source(spark, sf0001), target, runs[:2])
        monkeypatch.setattr(warehouse, "_SHARED", {})  # what a new application starts with
        again = Warehouse.for_source(spark, sf0001)
        assert again.processed_runs(target.name) == {r.run_id for r in runs[:2]}
        load_runs(again, target, runs[:3])
        assert [r.run_id for r in again.audit_rows(target.name)] == [r.run_id for r in runs[:3]]
    finally:
        spark.conf.unset(warehouse.LASTING)


def test_row_limit_holds_only_for_targets_that_set_it(spark, sf0001):
    wh = Warehouse.for_source(spark, sf0001)
    base = assets.master_target(spark, sf0001)
    run = extracts.schedule(spark, sf0001, "Asset")[:1]
    for name, limit, status in (("limited", 1, "Failed"), ("unlimited", None, "Succeeded")):
        load_runs(wh, replace(base, spec=replace(base.spec, target=name), row_limit=limit), run)
        assert [r.status for r in wh.audit_rows(name)] == [status]


def test_refused_load_raises_and_publishes_nothing(spark, sf0001):
    wh = Warehouse.for_source(spark, sf0001)
    base = assets.master_target(spark, sf0001)
    first, second = extracts.schedule(spark, sf0001, "Asset")[:2]
    target = replace(base, spec=replace(base.spec, target="refused"))
    before = apply_run(wh, target, first)
    with pytest.raises(LoadFailed, match="quantity_limit"):
        apply_run(wh, replace(target, row_limit=0), replace(second, load_mode="Full"))
    assert wh.last_commit("refused").tables == before.tables
    assert [r.status for r in wh.audit_rows("refused")] == ["Succeeded", "Failed"]


def test_presets_may_come_later_but_never_change_a_key(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    preset = lambda *rows: spark.createDataFrame(rows, "domain_code string, system_code string, business_key string, master_key long")
    keys = lambda *rows: spark.createDataFrame(rows, "system_code string, business_key string")
    found = lambda: {(r.system_code, r.business_key): r.master_key for r in registry.registry(wh).collect()}
    old = [("Asset", "s", "a", 7), ("Site", "s", "x", 500)]
    registry.allocate(wh, preset(*old), keys(("s", "a"), ("s", "b"), ("s", None)), "Asset")
    first = found()
    assert set(first) == {("s", "a"), ("s", "b")} and first["s", "a"] == 7 and first["s", "b"] > 500
    later = [*old, ("Asset", "s", "b", 8), ("Asset", "t", "a", 7)]
    for _ in range(2):
        registry.allocate(wh, preset(*later), keys(("s", "b"), ("t", "a")), "Asset")
        assert found() == first | {("t", "a"): 7} and registry.registry(wh).count() == 3
    with pytest.raises(ValueError):
        registry.allocate(wh, preset(("Asset", "t", "c", first["s", "b"])), keys(), "Asset")


def test_refused_snapshot_fact_fails_the_job(spark, sf0001, tmp_path):
    run = [r for r in extracts.schedule(spark, sf0001, "WorkOrder") if r.full_like][-1]
    orders = extracts.read_table(spark, sf0001, "work_orders")
    twice = orders.where(F.col("run_id") == run.run_id).limit(1).withColumn("priority", F.col("priority") + 1)
    orders.unionByName(twice).write.parquet(f"{tmp_path}/work_orders.parquet")
    extracts.read_table(spark, sf0001, "load_runs").write.parquet(f"{tmp_path}/load_runs.parquet")
    with pytest.raises(LoadFailed):
        facts.rebuild_snapshot_fact(spark, str(tmp_path))
