"""Best records, change feeds and matches of assets across systems."""

import datetime as dt
from collections import defaultdict

from brute import half_up, rows
from pyspark.sql import functions as F

from tessera.operators.matching import match_records
from tessera.plans import asset_records, assets

OPEN = dt.datetime(9999, 12, 31)


def test_change_feed_turns_the_old_assets_into_the_new_ones(spark, sf0001):
    since, until = dt.datetime(2024, 3, 20), dt.datetime(2024, 6, 30)
    versions = [r for r in assets.asset_master_history(spark, sf0001).collect() if r.asset_sk != -1]
    at = lambda t: {(r.system_code, r.asset_number): tuple(r[a] for a in assets.ATTRIBUTES) for r in versions if r.dw_start_date <= t <= r.dw_end_date}
    old, new = at(since), at(until)
    feed = asset_records.asset_change_feed(spark, sf0001).collect()
    state = dict(old)
    for r in feed:
        key, values = (r.system_code, r.asset_number), tuple(r[a] for a in assets.ATTRIBUTES)
        assert r.change_type == ("I" if key not in old else "D" if key not in new else "U") and old.get(key) != new.get(key)
        if r.change_type == "U":
            assert r.changed_columns == sorted(a for a, x, y in zip(assets.ATTRIBUTES, old[key], new[key], strict=True) if x != y)
        else:
            assert r.changed_columns is None
        state.pop(key, None)
        if r.change_type != "D":
            state[key] = values
    assert state == new and len({(r.system_code, r.asset_number) for r in feed}) == len(feed) > 0


def test_golden_record(spark, sf0001):
    rank = {r["system_code"]: r["system_key"] for r in rows(f"{sf0001}/source_systems.parquet")}
    shared = {(r["system_code"], r["business_key"]): r["master_key"] for r in rows(f"{sf0001}/master_key_presets.parquet") if r["domain_code"] == "Asset"}
    records = [
        ((r.system_code, r.asset_number), 0, tuple(r[c] for c in asset_records.DESCRIPTION))
        for r in assets.asset_master_history(spark, sf0001).collect()
        if r.asset_sk != -1 and r.dw_end_date == OPEN and not r.dw_is_deleted
    ]
    entries = {tuple(r.values()) for r in rows(f"{sf0001}/asset_registers.parquet")}
    records += [((system, number), 1, (name, site, half_up(capacity), date)) for system, number, name, site, capacity, date in entries]
    groups = defaultdict(list)
    for r in records:
        groups[shared.get(r[0], r[0])].append(r)
    want = set()
    for group in groups.values():
        group.sort(key=lambda r: (rank.get(r[0][0], 10**9), r[0], r[1]))
        best = tuple(next((r[2][i] for r in group if r[2][i] is not None), None) for i in range(4))
        want.add((*group[0][0], *best, tuple(sorted({r[0][0] for r in group})), len(group)))
    got = [(*tuple(r)[:6], tuple(r.systems), r.records) for r in asset_records.asset_golden_record(spark, sf0001).collect()]
    assert set(got) == want and len(got) == len(want) and sum(r[-1] for r in got) == len(records)


def test_matches_of_presets_held_out(spark, sf001):
    left = asset_records.current_assets(spark, sf001).select(*assets.KEYS, *asset_records.DESCRIPTION)
    right = asset_records.registered_assets(spark, sf001).dropDuplicates(list(assets.KEYS))
    keys = asset_records.shared_keys(spark, sf001)
    side = lambda name: keys.select("master_key", F.struct(*assets.KEYS).alias(name))
    pairs = side("left").join(side("right"), "master_key").filter("left.system_code <> right.system_code")
    numbers = lambda df: {(tuple(r.left), tuple(r.right)) for r in df.collect()}
    here = {tuple(r) for r in left.select(*assets.KEYS).collect()}, {tuple(r) for r in right.select(*assets.KEYS).collect()}
    held_out = {p for p in numbers(pairs.filter("master_key % 2 = 0")) if p[0] in here[0] and p[1] in here[1]}
    found = match_records(left, right, pairs.filter("master_key % 2 = 1").select("left", "right"))
    matches = numbers(found.filter("NOT known"))
    judged = {p for p in matches if p[0] in {a for a, _ in held_out} and p[1][0] == "GIS" or p[1] in {b for _, b in held_out}}
    assert len(held_out) >= 10
    assert len(matches & held_out) >= 0.9 * len(held_out), sorted(held_out - matches)
    assert len(judged & held_out) >= 0.95 * len(judged), sorted(judged - held_out)
    assert len({b for _, b in matches}) == len(matches) == len({(a, b[0]) for a, b in matches})
