"""How merges spread over tasks."""

from pyspark.sql import functions as F

from tessera.operators.history import BUCKETS_PER_TASK, by_bucket
from tessera.plans.loading import ROWS_PER_TASK, _buckets
from tessera.sources.warehouse import Warehouse

def test_larger_merges_take_more_tasks(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    buckets = _buckets(wh, 40 * ROWS_PER_TASK)
    assert buckets == 40 * BUCKETS_PER_TASK
    spread = by_bucket(spark.range(40_000), ["id"], buckets)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert spread.rdd.getNumPartitions() == 40 and max(sizes) < 2.5 * 1000
