"""Runs that are merged by one job against the same runs applied one at a time."""

import datetime as dt
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tessera.operators.backlog import branches, one_pass
from tessera.operators.history import HistorySpec, RunContext
from tessera.plans import facts
from tessera.plans.loading import HistoryTarget, apply_run, attempt, load_runs, published
from tessera.sources.extracts import LoadRun, schedule
from tessera.sources.warehouse import Warehouse

SPEC = HistorySpec("things", "sk", ("k",), ("v",))


def context(run_id, day, mode="Delta"):
    return RunContext(run_id, mode, dt.datetime(2024, 1, day), "s", "p", None)


def test_branches_follow_the_runs_in_force():
    runs = [context(i, day) for i, day in enumerate([1, 3, 5, 5, 7, 4, 9])]
    found = [([r.run_id for r in b.runs], b.first_own) for b in branches(runs)]
    assert found == [([0, 1, 2], 0), ([0, 1, 3, 4], 2), ([0, 1, 5, 6], 2)]
    assert branches(runs)[1].rewound_to(1) == dt.datetime(2024, 1, 5) and branches(runs)[1].rewound_to(4) is None


def test_initial_runs_open_a_pass():
    runs = [context(0, 5, "Initial"), context(1, 6), context(2, 5), context(3, 9), context(4, 10, "Initial"), context(5, 11), context(6, 12)]
    assert [[r.run_id for r in p] for p in one_pass(runs, 2)] == [[0, 1], [2, 3], [4, 5], [6]]


def made_runs(seed):
    """Runs and rows invented for the test: backdated, repeated, empty and refused runs, and keys that come and go."""
    rng, runs, rows = random.Random(seed), [], []
    for i in range(1, 12):
        mode = "Initial" if i == 1 or (i == 8 and seed % 2) else rng.choice(["Full", "Delta", "Delta"])
        day = i * 2 if rng.random() < 0.7 else max(1, i * 2 - rng.randrange(0, 9))
        runs.append(LoadRun(i, "Thing", mode, dt.datetime(2024, 1, 1) + dt.timedelta(days=day), None, "", dt.datetime(2024, 6, i), f"s{i}", "p", None))
        rows += [(i, f"k{k}", rng.randrange(3) or None) for k in range(8) if rng.random() < (0.5 if i != 6 else 0)]
        rows += [rows[-1]] if rows and rows[-1][0] == i else []
        if i == 4:
            rows += [(i, "k0", 7), (i, "k0", 8)]
        if i == 9:
            rows.append((i, None, 1))
    return runs, rows


@pytest.mark.parametrize(("seed", "layout", "first"), [(1, "single", 11), (2, "pair", 5)])
def test_one_job_equals_single_runs(spark, tmp_path, seed, layout, first):
    runs, rows = made_runs(seed)
    extract = spark.createDataFrame(rows, "run int, k string, v int").coalesce(1)
    stage = lambda run: extract.filter(F.col("run") == run.run_id).select("k", "v")
    many, single = (HistoryTarget(replace(SPEC, target=name), stage, layout=layout, row_limit=100) for name in ("many", "single"))
    wh = Warehouse(spark, str(tmp_path))
    load_runs(wh, many, runs[:first])
    load_runs(wh, many, runs)  # goes on from a state that holds versions
    for run in runs:
        attempt(apply_run, wh, single, run)
    plain = lambda df: sorted((tuple(r) for r in df.drop("sk", "dw_change", "dw_in_batch", "dw_is_last_version").collect()), key=repr)
    compared = ("run_id", "status", "rows_read", "rows_written", "new_keys", "updated", "skipped", "deleted", "state_rows", "message")
    for a, b in zip(wh.audit_rows("many"), wh.audit_rows("single"), strict=True):
        assert [a[c] for c in compared] == [b[c] for c in compared]
        expected = {c["check_name"]: c for c in b.checks}
        assert all(c == expected[c["check_name"]] for c in a.checks) and len(a.checks) >= 4
        if a.run_id in (3, 5, 7, 11):
            assert plain(published(wh, many, before_run=a.run_id + 1)) == plain(published(wh, single, before_run=a.run_id + 1))
    last = [sorted(map(tuple, published(wh, t).select("k", "dw_version", "dw_is_last_version").collect()), key=repr) for t in (many, single)]
    assert last[0] == last[1]
    state = published(wh, many)
    assert state.select("sk").distinct().count() == state.count()


def test_several_runs_take_one_folder(spark, tmp_path):
    runs = [LoadRun(i, "Thing", "Delta", dt.datetime(2024, 1, i), None, "", None, "s", "p", None) for i in range(1, 6)]
    rows = spark.createDataFrame([(i, f"k{i % 2}", i) for i in range(1, 6)], "run int, k string, v int")
    wh = Warehouse(spark, str(tmp_path))
    load_runs(wh, HistoryTarget(SPEC, lambda run: rows.filter(F.col("run") == run.run_id).select("k", "v")), runs)
    audit = wh.audit_rows(SPEC.target)
    assert [r.run_id for r in audit] == [1, 2, 3, 4, 5] and len({r.tables[SPEC.target] for r in audit}) == 1
    assert [wh.read_commit(r, SPEC.target).count() for r in audit] == [2, 3, 4, 5, 6]


def test_fact_runs_in_one_job_equal_single_runs(spark, sf0001):
    wh, extract = Warehouse.for_source(spark, sf0001), facts.meter_extract(spark, sf0001)
    runs = [replace(r, load_mode="Full") if i in (5, 9) else r for i, r in enumerate(schedule(spark, sf0001, "MeterReading")[:11])]
    # run 7 is made to send one reading with two values
    clash = extract.filter(F.col("run_id") == runs[7].run_id).limit(1).withColumn("reading_value", F.lit(-1.5))
    extract = extract.unionByName(clash).cache()
    facts.apply_fact_backlog(wh, extract, runs[:7], "many_facts")
    facts.apply_fact_backlog(wh, extract, runs[7:], "many_facts")
    for run in runs:
        attempt(facts.apply_fact_run, wh, extract, run, target="single_facts")
    compared = ("run_id", "status", "rows_read", "rows_written", "new_keys", "updated", "skipped", "deleted", "state_rows")
    for a, b in zip(wh.audit_rows("many_facts"), wh.audit_rows("single_facts"), strict=True):
        assert [a[c] for c in compared] == [b[c] for c in compared]
        assert all(c.passed for c in a.checks) == (a.status == "Succeeded")
    rows = lambda target, before=None: sorted((tuple(r) for r in facts.fact_state(wh, before, target).select(*facts.FACT_COLUMNS[1:]).collect()), key=repr)
    for before in (None, runs[5].run_id, runs[6].run_id, runs[10].run_id):
        assert rows("many_facts", before) == rows("single_facts", before) != []
    state = facts.fact_state(wh, target="many_facts")
    assert state.select("fact_sk").distinct().count() == state.count()
