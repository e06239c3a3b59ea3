"""Facts fed run by run."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import facts
from tessera.plans.waiting_runs import merge_waiting, take_run, waiting_runs
from tessera.sources.extracts import LoadRun
from tessera.sources.warehouse import Warehouse


def made_extract(spark, runs):
    """Readings invented for the test: each run sends 40 new ones and corrects one of the run before."""
    rows = spark.range(1, runs + 1).select(F.col("id").cast("int").alias("run_id"), F.explode(F.sequence(F.lit(0), F.lit(40))).alias("n"))
    at = F.expr("TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, n)")
    return rows.selectExpr("run_id * 40 + n - 1 AS reading_id", "run_id", "'S' AS system_code", "'A' AS asset_number", "'ENERGY' AS meter_type", "n").select(
        F.col("reading_id").cast("long"), "run_id", "system_code", "asset_number", "meter_type", at.alias("reading_at"), F.col("run_id").cast("double").alias("reading_value"), F.lit("kWh").alias("unit"), F.lit("G").alias("quality_code"), at.alias("received_at")
    )


def test_few_merges_give_the_fact_of_all_runs(spark, tmp_path):
    runs = [LoadRun(i, "MeterReading", "Full" if i in (1, 7) else "Delta", dt.datetime(2024, 1, i), None, "", dt.datetime(2024, 1, i), f"s{i}", "p", None) for i in range(1, 13)]
    wh, extract = Warehouse(spark, str(tmp_path)), made_extract(spark, 12)
    for run in runs:
        take_run(wh, extract.filter(F.col("run_id") == run.run_id), run, "fed")
        assert wh.processed_runs("fed") == set(range(1, run.run_id + 1))
    assert waiting_runs(wh, "fed")
    merge_waiting(wh, "fed")
    assert not waiting_runs(wh, "fed")
    assert len({r.tables["fed"] for r in wh.audit_rows("fed")}) <= 4  # not one for each run
    facts.apply_fact_backlog(wh, extract, runs, "at_once")
    rows = lambda target: sorted(map(repr, facts.fact_state(wh, target=target).drop("fact_sk").collect()))
    assert rows("fed") == rows("at_once") != []
    fed = facts.fact_state(wh, target="fed")
    assert fed.select("fact_sk").distinct().count() == fed.count()
    assert "dw_hash" not in wh.read("at_once").columns  # hashes are worked out where they are compared
