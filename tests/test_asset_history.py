import datetime as dt

from brute import END, INITIAL, half_up, rows, runs_of, scd2

from tessera.plans import assets as A

KEYS = ("system_code", "asset_number")
ATTRS = ("asset_name", "asset_class", "site_code", "parent_asset_number", "capacity", "purchase_cost", "commissioned_on", "is_active", "row_guid")


def expected_master(source_dir, capacity=half_up):
    runs = runs_of(source_dir, "Asset")
    batches = {}
    for r in rows(f"{source_dir}/asset_snapshots.parquet"):
        r = dict(r)
        r["capacity"] = capacity(r["capacity"])
        batches.setdefault(r["run_id"], []).append(r)
    return scd2(runs, batches, lambda r: tuple(r[k] for k in KEYS), lambda r: tuple(r[a] for a in ATTRS))


def as_set(versions):
    return {(v["key"], v["attrs"], v["version"], v["start"], v["end"], v["current"], v["deleted"]) for v in versions}


def spark_set(df, sk="asset_sk", attrs=ATTRS):
    out = set()
    for r in df.collect():
        if r[sk] == -1:
            continue
        out.add((tuple(r[k] for k in KEYS), tuple(r[a] for a in attrs), r.dw_version, r.dw_start_date, r.dw_end_date, r.dw_is_current, r.dw_is_deleted))
    return out


def test_master_history_matches_brute_force(spark, sf001):
    df = A.asset_master_history(spark, sf001)
    assert df.columns == list(A.MASTER_COLUMNS)
    assert spark_set(df) == as_set(expected_master(sf001))
    sks = [r.asset_sk for r in df.collect()]
    assert len(sks) == len(set(sks)) and all(s > 0 for s in sks if s != -1)
    unknown = [r for r in df.collect() if r.asset_sk == -1]
    assert len(unknown) == 1
    u = unknown[0]
    assert (u.system_code, u.asset_name, u.capacity, u.dw_version, u.dw_start_date, u.dw_end_date) == ("UNKNOWN", "UNKNOWN", None, 1, INITIAL, END)


def test_datastore_truncates_capacity(spark, sf001):
    df = A.asset_datastore(spark, sf001)
    trunc = lambda x: None if x is None else int(x)
    exp = expected_master(sf001, capacity=trunc)
    attrs = tuple(a for a in ATTRS if a != "capacity") + ("capacity",)
    got = set()
    for r in df.collect():
        got.add((tuple(r[k] for k in KEYS), tuple(r[a] for a in attrs), r.dw_version, r.dw_start_date, r.dw_end_date, r.dw_is_current, r.dw_is_deleted))
    reordered = set()
    for v in exp:
        a = dict(zip(ATTRS, v["attrs"]))
        reordered.add((v["key"], tuple(a[x] for x in attrs), v["version"], v["start"], v["end"], v["current"], v["deleted"]))
    assert got == reordered
    assert df.filter("ds_sk = -1").count() == 0


def test_backdated_replay_law(spark, sf001):
    """Apart from keys, replaying equals loading only the earlier runs and then the backdated one."""
    df = A.asset_replay_backdated(spark, sf001)
    runs = runs_of(sf001, "Asset")
    back = [r for i, r in enumerate(runs) if any(p["effective_at"] > r["effective_at"] for p in runs[:i])][-1]
    kept = [r for r in runs if r["effective_at"] < back["effective_at"] and r["run_id"] < back["run_id"]] + [back]
    batches = {}
    for r in rows(f"{sf001}/asset_snapshots.parquet"):
        r = dict(r)
        r["capacity"] = half_up(r["capacity"])
        batches.setdefault(r["run_id"], []).append(r)
    exp = scd2(kept, batches, lambda r: tuple(r[k] for k in KEYS), lambda r: tuple(r[a] for a in ATTRS))
    assert spark_set(df) == as_set(exp)


def test_resume_equals_uninterrupted(spark, sf001):
    a = A.asset_history_resume(spark, sf001)
    b = A.asset_master_history(spark, sf001)
    drop = lambda df: {tuple(r) for r in df.drop("asset_sk").collect()}
    assert drop(a) == drop(b)


def test_snapshot_as_of(spark, sf001):
    at = dt.datetime(2024, 3, 20)
    df = A.asset_snapshot_as_of(spark, sf001, at)
    exp = {v["key"] for v in expected_master(sf001) if v["start"] <= at <= v["end"]} | {("UNKNOWN", "UNKNOWN")}
    got = [tuple(r[k] for k in KEYS) for r in df.collect()]
    assert len(got) == len(set(got)) and set(got) == exp


def test_backdated_run_records_runs_to_rerun(spark, sf001):
    from tessera.sources.warehouse import Warehouse

    A.asset_master_history(spark, sf001)
    runs = runs_of(sf001, "Asset")
    back = [r for i, r in enumerate(runs) if any(p["effective_at"] > r["effective_at"] for p in runs[:i])][-1]
    row = [r for r in Warehouse.for_source(spark, sf001).audit_rows("asset_master_history") if r.run_id == back["run_id"]][-1]
    later = [r["run_id"] for r in runs if r["run_id"] < back["run_id"] and r["effective_at"] >= back["effective_at"]]
    assert row.message and all(str(x) in row.message for x in later)
