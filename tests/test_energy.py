"""Energy reports against a plain-Python replay of the meter runs."""

import datetime as dt
import math
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from brute import rows, runs_of

from tessera.plans import energy, facts

COLUMNS = facts.FACT_ATTRIBUTES


@pytest.fixture(scope="module")
def states(sf0001):
    """The live readings after each run."""
    batches, fact, states = defaultdict(dict), {}, []
    for r in rows(f"{sf0001}/meter_readings.parquet"):
        batches[r["run_id"]].setdefault(r["reading_id"], set()).add(tuple(r[c] for c in COLUMNS))
    for run in runs_of(sf0001, "MeterReading"):
        batch = batches[run["run_id"]]
        if all(len(found) == 1 for found in batch.values()) and None not in batch:
            kept = {} if run["mode"] in ("Initial", "Full") else fact
            fact = kept | {k: dict(zip(COLUMNS, next(iter(v)), strict=True)) for k, v in batch.items()}
        states.append((run, fact))
    return states


def usable(fact):
    return {k: r for k, r in fact.items() if r["meter_type"] == "ENERGY" and r["reading_value"] not in (None, -9999.0)}


def test_local_days(spark, sf0001, states):
    zones = {r["system_code"]: ZoneInfo(r["time_zone"]) for r in rows(f"{sf0001}/source_systems.parquet")}
    want = defaultdict(list)
    for r in usable(states[-1][1]).values():
        local = r["reading_at"].replace(tzinfo=dt.timezone.utc).astimezone(zones[r["system_code"]])
        want[r["system_code"], r["asset_number"], local.date()].append(r["reading_value"])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = {(r.system_code, r.asset_number, r.local_day): r for r in energy.meter_local_day_energy(spark, sf0001).collect()}
            assert got.keys() == want.keys()
            for (system, asset, day), r in got.items():
                start, end = (dt.datetime.combine(d, dt.time(), zones[system]).timestamp() for d in (day, day + dt.timedelta(days=1)))
                values = want[system, asset, day]
                assert r.readings == len(values) and math.isclose(r.energy_kwh, sum(values), rel_tol=1e-9) and r.day_hours == (end - start) / 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_restated_months(spark, sf0001, states):
    final, want = usable(states[-1][1]), {}
    month = lambda r: r["reading_at"].date().replace(day=1)
    for first in {month(r) for _, fact in states for r in usable(fact).values()}:
        after = (first + dt.timedelta(days=32)).replace(day=1)
        closing = next((usable(fact) for run, fact in states if run["effective_at"].date() >= after), None)
        now, then = ({k: r for k, r in f.items() if month(r) == first} for f in (final, closing or {}))
        groups = defaultdict(set)
        for f in (now, then):
            for k, r in f.items():
                groups[r["system_code"], r["asset_number"]].add(k)
        for group, ids in groups.items():
            total = lambda f, ids=ids: round(sum(f[i]["reading_value"] for i in ids if i in f), 4)
            changed = sum(i in now and i in then and now[i]["reading_value"] != then[i]["reading_value"] for i in ids)
            known = (len(ids - then.keys()), len(ids - now.keys()), changed)
            want[*group, first] = (None, total(now), None, None, None) if closing is None else (total(then), total(now), *known)
    found = energy.monthly_energy_restatement(spark, sf0001).collect()
    assert {tuple(r)[:3]: tuple(round(v, 4) if isinstance(v, float) else v for v in tuple(r)[3:]) for r in found} == want
    assert sum(r.added or 0 for r in found) and any(r.reported_kwh is None for r in found)
