"""Reports over the version tables, against brute-force versions."""

import datetime as dt

from tessera.plans import assets, hierarchy

END = dt.datetime(9999, 12, 31)


def versions(spark, sf):
    return [r for r in assets.asset_master_history(spark, sf).collect() if r.asset_sk != -1]


def test_daily_live_counts(spark, sf001):
    vs = versions(spark, sf001)
    want = {}
    d = dt.date(2024, 1, 1)
    while d <= dt.date(2024, 6, 30):
        noon = dt.datetime(d.year, d.month, d.day, 12)
        for v in vs:
            if v.dw_start_date <= noon <= v.dw_end_date:
                want[(d, v.system_code)] = want.get((d, v.system_code), 0) + 1
        d += dt.timedelta(days=1)
    got = {(r.day, r.system_code): r.live_assets for r in assets.asset_daily_live_counts(spark, sf001).collect()}
    assert got == want


def test_month_ends_rebuild_and_rewind(spark, sf001):
    vs = versions(spark, sf001)
    ends = [dt.datetime(2024, m, 1) for m in range(2, 7)] + [dt.datetime(2024, 7, 1)]
    ends = [e - dt.timedelta(seconds=1) for e in ends]
    want = {(m, v.system_code, v.asset_number, v.dw_version) for m in ends for v in vs if v.dw_start_date <= m <= v.dw_end_date}
    got = {(r.month_end, r.system_code, r.asset_number, r.dw_version) for r in assets.asset_month_end_snapshots(spark, sf001).collect()}
    assert got == want
    by_key = {}
    for v in vs:
        by_key.setdefault((v.system_code, v.asset_number), []).append(v)
    want_end = {}
    for k, group in by_key.items():
        group.sort(key=lambda v: v.dw_version)
        for a, b in zip(group, group[1:] + [None]):
            want_end[(k, a.dw_version)] = b.dw_start_date - dt.timedelta(seconds=1) if b else (END if a.dw_is_current else a.dw_end_date)
    got_end = {((r.system_code, r.asset_number), r.dw_version): r.dw_end_date for r in assets.asset_rebuild_end_dates(spark, sf001).collect() if r.system_code != "UNKNOWN"}
    assert got_end == want_end
    t = dt.datetime(2024, 4, 1)
    want_rw = set()
    for v in vs:
        if v.dw_start_date < t:
            reopen = v.dw_end_date >= t - dt.timedelta(seconds=1)
            want_rw.add((v.system_code, v.asset_number, v.dw_version, END if reopen else v.dw_end_date, True if reopen else v.dw_is_current, False if reopen else v.dw_is_deleted))
    got_rw = {(r.system_code, r.asset_number, r.dw_version, r.dw_end_date, r.dw_is_current, r.dw_is_deleted) for r in assets.asset_rewind(spark, sf001, t).collect() if r.system_code != "UNKNOWN"}
    assert got_rw == want_rw


def test_change_counts_add_up(spark, sf001):
    counts = {r.run_id: r for r in assets.asset_change_counts(spark, sf001).collect()}
    checks = {(r.run_id, r.check_name): r for r in assets.asset_batch_checks(spark, sf001).collect()}
    for run_id, r in counts.items():
        if r.status == "Succeeded":
            assert r.new_keys + r.updated + r.skipped == checks[(run_id, "total_quantity")].expected
        else:
            assert r.new_keys is None and not (checks[(run_id, "quantity_pk")].passed and checks[(run_id, "null_pk")].passed)


def test_hierarchy_closure_matches_bfs(spark, sf001):
    links = [tuple(r) for r in hierarchy.latest_links(spark, sf001).collect()]
    parents = {}
    for system, child, parent in links:
        parents.setdefault((system, child), set()).add(parent)
    want = {}
    for (system, node) in parents:
        frontier, depth, seen = {node}, 0, {}
        while frontier:
            depth += 1
            nxt = set()
            for n in frontier:
                for p in parents.get((system, n), ()):
                    if p not in seen:
                        seen[p] = depth
                        nxt.add(p)
            frontier = nxt
        for anc, d in seen.items():
            want[(system, node, anc)] = d
    got = {(r.system_code, r.asset_number, r.ancestor_number): r.depth for r in hierarchy.asset_hierarchy_closure(spark, sf001).collect()}
    assert got == want


def test_closure_on_a_cycle(spark):
    # A made-up graph: a -> b -> a is a cycle, c hangs under a.
    edges = spark.createDataFrame([("s", "a", "b"), ("s", "b", "a"), ("s", "c", "a")], "system_code string, child string, parent string")
    from tessera.operators.hierarchy import transitive_closure
    from tessera.sources.warehouse import work_root

    work_root(spark)
    got = {(r.node, r.ancestor): r.depth for r in transitive_closure(edges, "system_code", "child", "parent").collect()}
    assert got == {("a", "b"): 1, ("b", "a"): 1, ("c", "a"): 1, ("a", "a"): 2, ("b", "b"): 2, ("c", "b"): 2}
