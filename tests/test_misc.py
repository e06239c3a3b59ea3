import pytest
from pyspark.sql import types as T

from tessera.plans import assets
from tessera.sources.extracts import SchemaMismatch, require_schema


def test_schema_check_refuses_missing_and_retyped_columns(spark):
    declared = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    ok = spark.createDataFrame([(1, "x", 2.0)], "a int, b string, c double")
    assert require_schema(ok, declared).columns == ["a", "b"]
    with pytest.raises(SchemaMismatch):
        require_schema(spark.createDataFrame([(1,)], "a int"), declared)
    with pytest.raises(SchemaMismatch):
        require_schema(spark.createDataFrame([("1", "x")], "a string, b string"), declared)


def test_violations_agree_with_checks(spark, sf001):
    checks = {r.check_name: r.actual for r in assets.asset_history_checks(spark, sf001).collect()}
    v = assets.asset_history_violations(spark, sf001).collect()
    assert checks["current_flag"] == sum(r.multiple_current for r in v)
    assert checks["start_date"] == sum(r.overlap for r in v)
    assert checks["version"] == sum(r.duplicate_version for r in v)
    assert checks["deleted_rows"] == sum(r.deleted_key for r in v)
