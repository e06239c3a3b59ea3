"""The pair whose history only grows, against the pair that is written whole."""

from tessera.operators.history import HistorySpec
from tessera.operators.keys import new_master_keys, resolve_master_keys
from tessera.plans import assets, growing_pair
from tessera.plans.loading import Interrupted
from tessera.sources.extracts import schedule
from tessera.sources.warehouse import Warehouse


def test_interrupted_loads_give_the_whole_pair(spark, sf0001):
    found = growing_pair.asset_history_pair_resume(spark, sf0001)
    want = assets.asset_master_key_pair(spark, sf0001)
    assert found.columns == want.columns
    plain = lambda df: sorted((tuple(r) for r in df.drop("asset_sk").collect()), key=repr)
    assert plain(found) == plain(want)
    assert found.select("asset_sk").distinct().count() == found.count()


def test_growing_tables_are_not_broadcast(spark, capsys, tmp_path):
    def stored(name, rows, schema):  # so that Spark knows how small they are
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    current = stored("current", [(1, "a", 1)], "asset_mk long, dw_hash string, dw_version int")
    batch = spark.createDataFrame([(1, "b", 1, 1), (2, "c", 1, 1)], "asset_mk long, dw_hash string, _rows long, _n long")
    found = growing_pair.find_changes(current, batch, "asset_mk", full=False)
    assert sorted((r.asset_mk, r.change) for r in found.collect()) == [(1, "Update"), (2, "New")]
    registry = stored("registry", [("Asset", "S", "a", 7)], "domain_code string, system_code string, business_key string, master_key long")
    rows = spark.createDataFrame([("S", "a"), ("S", None)], "system_code string, asset_number string")
    resolved = resolve_master_keys(rows, registry, "Asset", "system_code", "asset_number", "asset_mk")
    unseen = new_master_keys(registry, rows.withColumnRenamed("asset_number", "business_key"), "Asset", 7, 8)
    capsys.readouterr()
    for df in (found, resolved, unseen):
        df.explain()
        joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
        assert any("SortMergeJoin" in line for line in joins)
        assert all("[_bucket#" in line for line in joins if "Broadcast" in line)  # the sizes of the buckets, a row for each


def test_runs_write_only_the_history_they_close(spark, sf0001):
    wh = Warehouse.for_source(spark, sf0001)
    spec = HistorySpec("growing", "asset_sk", assets.KEYS, assets.ATTRIBUTES, mk="asset_mk")
    target = assets.mk_target(spark, sf0001, wh, spec, "pair")
    runs = schedule(spark, sf0001, "Asset")[:5]
    before, kept = {}, 0
    for run in runs:
        state = sorted(map(repr, growing_pair.published_pair(wh, target).collect())) if before else None
        try:
            row = growing_pair.apply_growing_run(wh, target, run, stop_between=True)
            assert row.status == "Failed"  # refused before anything is written
            continue
        except Interrupted:
            assert state is None or sorted(map(repr, growing_pair.published_pair(wh, target).collect())) == state
        row = growing_pair.apply_growing_run(wh, target, run)
        folders = growing_pair.history_folders(row.tables)
        kept += sum(folders.get(i) == path for i, path in before.items())
        if run.run_id in folders:
            assert spark.read.parquet(folders[run.run_id]).count() == row.updated + row.deleted > 0
        before = folders
    assert kept > 0
