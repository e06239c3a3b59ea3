"""Plain-Python restatements of the load rules, used as test oracles.

They walk the runs one by one over Python lists, with none of the Spark
operators, so a shared mistake is unlikely.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pyarrow.parquet as pq

END = dt.datetime(9999, 12, 31)
INITIAL = dt.datetime(1990, 1, 1)
SECOND = dt.timedelta(seconds=1)


def rows(path, columns=None):
    return pq.read_table(path, columns=columns).to_pylist()


def half_up(x, places=4):
    if x is None:
        return None
    return decimal.Decimal(repr(x)).quantize(decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP)


def runs_of(source_dir, object_name):
    out = [r for r in rows(f"{source_dir}/load_runs.parquet") if r["object_name"] == object_name]
    for r in out:
        r["mode"] = r["load_mode"].strip().capitalize()
    return sorted(out, key=lambda r: r["run_id"])


def scd2(runs, batches, key_of, attrs_of, initial_backdate=True, day_grain=False):
    """Versions after applying ``runs``; ``batches[run_id]`` lists extract rows."""
    versions = []
    for run in runs:
        batch = {}
        bad = False
        seen = set()
        for r in batches.get(run["run_id"], []):
            k, a = key_of(r), attrs_of(r)
            if (k, a) in seen:
                continue
            seen.add((k, a))
            if any(p is None for p in k) or k in batch:
                bad = True
            batch[k] = a
        if bad:
            continue
        h = run["effective_at"].replace(microsecond=0)
        if day_grain:
            h = dt.datetime(h.year, h.month, h.day)
        versions = [v for v in versions if v["start"] < h or v["start"] == INITIAL]
        for v in versions:
            if v["end"] >= h - SECOND:
                v.update(end=END, current=True, deleted=False)
        open_ = {v["key"]: v for v in versions if v["end"] == END}
        last = {}
        for v in versions:
            last[v["key"]] = max(last.get(v["key"], 0), v["version"])
        for k, a in batch.items():
            o = open_.get(k)
            if o is not None and o["attrs"] == a:
                continue
            if o is not None:
                o.update(end=h - SECOND, current=False)
            ver = last.get(k, 0) + 1
            start = INITIAL if (run["mode"] == "Initial" and ver == 1 and initial_backdate) else h
            versions.append(dict(key=k, attrs=a, version=ver, start=start, end=END, current=True, deleted=False, run=run["run_id"]))
        if run["mode"] in ("Initial", "Full"):
            for k, o in open_.items():
                if k not in batch:
                    o.update(end=h - SECOND, current=False, deleted=True)
    return versions
