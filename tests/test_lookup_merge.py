"""Time-sliced as-of lookups of keys with very many versions, and keys numbered without gaps."""

import bisect
import datetime as dt
import random

from pyspark.sql import functions as F

from tessera.operators.history import consecutive_keys


def test_keys_have_no_gaps(spark):
    rows = spark.range(1000).select(F.concat(F.lit("k"), "id").alias("key"))
    first, again = (sorted(map(tuple, consecutive_keys(rows, "sk", ["key"], 70, 8).select("sk", "key").collect())) for _ in range(2))
    assert [sk for sk, _ in first] == list(range(71, 1071)) and first == again
    assert consecutive_keys(rows.limit(0), "sk", ["key"], 70, 8).isEmpty()
