"""Energy reports: daily energy in local calendar days, and what late and corrected readings changed in closed months."""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import hours_between, ts_lit
from tessera.operators.fact import live_after
from tessera.plans.facts import FACT, SENTINEL, fact_state, live_energy, load_fact
from tessera.sources.extracts import LoadRun, read_table, schedule
from tessera.sources.warehouse import Warehouse

ASSET = ("system_code", "asset_number")


def meter_local_day_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily energy per asset in the calendar days of its source system's time zone.

    Readings are in UTC. Times are converted between named zones, never through the session's own, so each reading falls into
    one local day, also in the hour that occurs twice. ``day_hours`` is 23 or 25 on days when the clocks change.
    """
    # one row per source system
    zones = F.broadcast(read_table(spark, source_dir, "source_systems").select("system_code", "time_zone"))
    rows = live_energy(spark, source_dir).join(zones, "system_code", "left").withColumn("time_zone", F.coalesce("time_zone", F.lit("UTC")))
    day = F.to_date(F.convert_timezone(F.lit("UTC"), F.col("time_zone"), F.col("reading_at")))
    days = rows.groupBy(*ASSET, "time_zone", day.alias("local_day")).agg(F.sum("reading_value").alias("energy_kwh"), F.count(F.lit(1)).alias("readings"))
    midnight = lambda d: F.convert_timezone(F.col("time_zone"), F.lit("UTC"), d.cast("timestamp_ntz"))
    length = hours_between(midnight(F.col("local_day")), midnight(F.date_add("local_day", 1)))
    return days.select(*ASSET, "local_day", "energy_kwh", "readings", length.alias("day_hours"))


def closing_runs(runs: list[LoadRun]) -> list[tuple[LoadRun, _dt.datetime | None, _dt.datetime]]:
    """The runs that close months: each with the start of the first month it closes (``None``: all before) and that of the
    first one it leaves open. A month closes with the first run that is effective after its end."""
    found, closed = [], None
    for run in runs:
        month = _dt.datetime(run.effective_at.year, run.effective_at.month, 1)
        if closed is None or month > closed:
            found.append((run, closed, month))
            closed = month
    return found


def energy_states(wh: Warehouse, closing: list[tuple[LoadRun, _dt.datetime | None, _dt.datetime]]) -> DataFrame:
    """Energy readings with their value when their month closed (``reported``) and now (``final``).

    Runs that were merged together share a folder, which is read once. A row that is in force both times comes with both values.
    """
    wanted = defaultdict(lambda: {"reported": [], "final": []})

    def want(name: str, commit, span: Column) -> None:
        if commit is not None:
            wanted[commit.tables[FACT].removesuffix("/dw_part=fact")][name].append((commit.run_id, span))

    want("final", wh.last_commit(FACT), F.lit(True))
    for run, first, closed in closing:
        span = F.col("reading_at") < ts_lit(closed)
        want("reported", wh.last_commit(FACT, run.run_id + 1), span if first is None else span & (F.col("reading_at") >= ts_lit(first)))
    usable = (F.col("meter_type") == "ENERGY") & F.col("reading_value").isNotNull() & (F.col("reading_value") != SENTINEL)
    month = F.to_date(F.trunc("reading_at", "month")).alias("month")
    parts = []
    for folder, states in wanted.items():
        rows = wh.spark.read.parquet(folder)
        live = live_after if "dw_part" in rows.columns else lambda _: ~F.col("dw_is_deleted")
        there = {name: reduce(lambda a, b: a | b, [live(run_id) & span for run_id, span in found], F.lit(False)) for name, found in states.items()}
        values = [F.when(test, F.col("reading_value")).alias(name) for name, test in there.items()]
        parts.append(rows.filter(usable).select(*ASSET, month, "reading_id", *values).filter("reported IS NOT NULL OR final IS NOT NULL"))
    none = fact_state(wh).limit(0).select(*ASSET, month, "reading_id", F.col("reading_value").alias("reported"), F.col("reading_value").alias("final"))
    return reduce(DataFrame.unionByName, parts or [none])


def monthly_energy_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Energy per asset and month as reported when the month closed, and as the fact has it now.

    Most readings are the same row in both states, and add to the sums as they are. The others meet in one group for each
    reading, which tells whether it was added, removed or changed since. Months that are still open have no reported energy.
    """
    wh = load_fact(spark, source_dir)
    closing = closing_runs(schedule(spark, source_dir, "MeterReading"))
    closed = closing[-1][2] if closing else None
    is_closed = F.lit(False) if closed is None else F.col("month").cast("timestamp_ntz") < ts_lit(closed)
    both = energy_states(wh, closing)
    settled = F.col("final").isNotNull() & (F.col("reported").isNotNull() | ~is_closed)
    moved = both.filter(~settled).groupBy(*ASSET, "month", "reading_id").agg(F.max("reported").alias("reported"), F.max("final").alias("final"))
    readings = both.filter(settled).unionByName(moved)
    sums = readings.groupBy(*ASSET, "month").agg(
        F.coalesce(F.sum("reported"), F.lit(0.0)).alias("reported_kwh"),
        F.coalesce(F.sum("final"), F.lit(0.0)).alias("final_kwh"),
        F.count_if(F.col("reported").isNull()).alias("added"),
        F.count_if(F.col("final").isNull()).alias("removed"),
        F.count_if(F.col("reported") != F.col("final")).alias("changed"),
    )
    known = {c: F.when(is_closed, F.col(c)) for c in ("reported_kwh", "added", "removed", "changed")}
    return sums.withColumns(known).select(*ASSET, "month", "reported_kwh", "final_kwh", "added", "removed", "changed")
