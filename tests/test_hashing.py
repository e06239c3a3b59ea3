import datetime as dt
import hashlib

from tessera.functions.hashing import compat_row_hash, row_hash


def test_compat_vector(spark):
    df = spark.createDataFrame([(1, "Ann", dt.date(2020, 1, 2))], "a int, b string, c date")
    assert df.select(compat_row_hash(df, ["a", "b", "c"])).first()[0] == "8C4EF134CF8E081FAD53092A70DB2A4C8A820530"


def test_compat_matches_hashlib_on_unicode_and_nulls(spark):
    # Names and codes made up for the test.
    rows = [("Zürich ", None, True), ("東京", "x~y", False), (None, "O'Brien\\", None)]
    df = spark.createDataFrame(rows, "a string, b string, c boolean")
    got = [r[0] for r in df.select(compat_row_hash(df, ["a", "b", "c"])).collect()]
    for (a, b, c), h in zip(rows, got):
        parts = [p for p in (a, b, None if c is None else str(int(c))) if p is not None] + [""]
        assert h == hashlib.sha256("~".join(parts).encode("utf-16-le")).hexdigest()[:40].upper()


def test_default_hash_tells_swapped_nulls_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    default = {r[0] for r in df.select(row_hash(df, ["x", "y"])).collect()}
    compat = {r[0] for r in df.select(compat_row_hash(df, ["x", "y"])).collect()}
    assert len(default) == 2 and len(compat) == 1
