"""The SCD2 core on a hand-worked timeline (rows made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators.history import HistorySpec, RunContext, empty_versions, rewind_versions, snapshot_as_of
from tessera.plans.loading import HistoryTarget, merge_checked

SPEC = HistorySpec("t", "sk", ("id",), ("name",))
END = dt.datetime(9999, 12, 31)


def ctx(day, mode):
    h = dt.datetime(2024, day[0], day[1])
    return RunContext(1, mode, h, "s", "ETL", h)


def load(spark, state, rows, c, after):
    batch = spark.createDataFrame(rows, "id int, name string")
    merged, _, _ = merge_checked(state, batch, HistoryTarget(SPEC, None), c, after, 4)
    return spark.createDataFrame(merged.select(state.columns).collect(), state.schema)


def rows_of(df):
    return {(r.id, r.name, r.dw_version, r.dw_start_date, r.dw_end_date, r.dw_is_current, r.dw_is_deleted) for r in df.filter("sk <> -1").collect()}


def test_insert_update_delete_return(spark):
    schema_src = spark.createDataFrame([], "id int, name string").schema
    s0 = empty_versions(spark, SPEC, schema_src, ctx((1, 1), "Initial"))
    s1 = load(spark, s0, [(1, "a"), (2, "b"), (3, "c")], ctx((1, 1), "Initial"), 0)
    s2 = load(spark, s1, [(1, "a"), (2, "B"), (4, "d")], ctx((2, 1), "Full"), 100)
    s3 = load(spark, s2, [(3, "c")], ctx((3, 1), "Delta"), 200)
    i = dt.datetime(1990, 1, 1)
    jan31 = dt.datetime(2024, 1, 31, 23, 59, 59)
    assert rows_of(s3) == {
        (1, "a", 1, i, END, True, False),
        (2, "b", 1, i, jan31, False, False),
        (2, "B", 2, dt.datetime(2024, 2, 1), END, True, False),
        (3, "c", 1, i, jan31, False, True),
        (3, "c", 2, dt.datetime(2024, 3, 1), END, True, False),
        (4, "d", 1, dt.datetime(2024, 2, 1), END, True, False),
    }
    assert s3.filter("sk = -1").count() == 1
    ids = lambda at: sorted(r.id for r in snapshot_as_of(s3, at).filter("sk <> -1").collect())
    assert ids(dt.datetime(2024, 1, 15)) == [1, 2, 3]
    assert ids(dt.datetime(2024, 2, 15)) == [1, 2, 4]
    assert ids(dt.datetime(2024, 1, 31, 23, 59, 59, 500000)) == [1, 2, 3]
    # Replaying the first batch as Full at 2024-02-01 leaves ids 1-3 open at version 1.
    s4 = load(spark, s3, [(1, "a"), (2, "b"), (3, "c")], ctx((2, 1), "Full"), 300)
    assert rows_of(s4) == {(k, n, 1, i, END, True, False) for k, n in [(1, "a"), (2, "b"), (3, "c")]}


def test_repeated_load_changes_nothing(spark):
    schema_src = spark.createDataFrame([], "id int, name string").schema
    s0 = empty_versions(spark, SPEC, schema_src, ctx((1, 1), "Initial"))
    s1 = load(spark, s0, [(1, "a"), (2, None)], ctx((1, 1), "Initial"), 0)
    s2 = load(spark, s1, [(1, "a"), (2, None)], ctx((2, 1), "Full"), 100)
    assert rows_of(s1) == rows_of(s2)
    assert s2.filter(F.col("dw_change") == "Skip").count() == 2


def test_rewind_discards_later_versions(spark):
    schema_src = spark.createDataFrame([], "id int, name string").schema
    s0 = empty_versions(spark, SPEC, schema_src, ctx((1, 1), "Initial"))
    s1 = load(spark, s0, [(1, "a")], ctx((1, 1), "Initial"), 0)
    s2 = load(spark, s1, [(1, "b")], ctx((2, 1), "Full"), 100)
    back = rewind_versions(s2, dt.datetime(2024, 2, 1))
    assert rows_of(back) == {(1, "a", 1, dt.datetime(1990, 1, 1), END, True, False)}
