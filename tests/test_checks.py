"""History checks on small version tables made up for the test."""

import datetime as dt

from tessera.operators.checks import HISTORY_RULES, history_counts, version_flags

E = dt.datetime(9999, 12, 31)
SCHEMA = "k string, dw_version int, dw_start_date timestamp_ntz, dw_end_date timestamp_ntz, dw_is_current boolean, dw_is_deleted boolean"


def counts(spark, rows, at=dt.datetime(2024, 3, 1)):
    df = spark.createDataFrame(rows, SCHEMA)
    frames = history_counts(df, ["k"], at)
    out = {}
    for f in frames:
        r = f.first()
        out[r.check_name] = r.actual
    assert set(out) == set(HISTORY_RULES)
    return out


def d(*a):
    return dt.datetime(*a)


def test_clean_history_passes(spark):
    rows = [("a", 1, d(2024, 1, 1), d(2024, 1, 31, 23, 59, 59), False, False), ("a", 2, d(2024, 2, 1), E, True, False)]
    assert counts(spark, rows) == {n: 0 for n in HISTORY_RULES}


def test_each_rule_fails_on_its_break(spark):
    two_current = [("a", 1, d(2024, 1, 1), E, True, False), ("a", 2, d(2024, 2, 1), E, True, False)]
    c = counts(spark, two_current)
    assert c["current_flag"] == 2 and c["start_date"] == 1
    gap = [("a", 1, d(2024, 1, 1), d(2024, 1, 20), False, False), ("a", 2, d(2024, 2, 1), E, True, False)]
    assert counts(spark, gap)["start_date"] == 0
    dup = [("a", 1, d(2024, 1, 1), d(2024, 1, 31, 23, 59, 59), False, False), ("a", 1, d(2024, 2, 1), E, True, False)]
    assert counts(spark, dup)["version"] == 2
    deleted = [("a", 1, d(2024, 1, 1), d(2024, 1, 31, 23, 59, 59), False, True)]
    assert counts(spark, deleted)["deleted_rows"] == 1
    churn = [("a", 1, d(2024, 1, 1), d(2024, 2, 29, 11, 59, 59), False, False), ("a", 2, d(2024, 2, 29, 12), E, True, False)]
    assert counts(spark, churn)["cardinality"] == 1


def test_violation_flags(spark):
    rows = [("a", 1, d(2024, 1, 1), E, True, False), ("a", 2, d(2024, 2, 1), E, True, False), ("b", 1, d(2024, 1, 1), E, True, False)]
    flags = {(r.k, r.dw_version): (r.multiple_current, r.overlap) for r in version_flags(spark.createDataFrame(rows, SCHEMA), ["k"], d(2024, 3, 1)).collect()}
    assert flags == {("a", 1): (True, False), ("a", 2): (True, True), ("b", 1): (False, False)}
