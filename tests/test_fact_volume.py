"""What the meter fact's loads and reports shuffle: narrow rows, and whole rows only once."""

import datetime as dt
from tessera.plans import energy, facts
from tessera.sources.extracts import LoadRun, schedule
from tessera.sources.warehouse import Warehouse

SENT = "_run int, reading_id long, system_code string, asset_number string, meter_type string, reading_at timestamp_ntz, reading_value double, unit string, quality_code string"


def sent(run, key, day, value, unit="kWh", quality="G"):
    """A reading made up for the test."""
    return (run, key, "S", "A", "ENERGY", dt.datetime(2024, 1, day), value, unit, quality)


def test_profiles_count_copies_and_conflicts(spark, tmp_path):
    same, nulls = sent(1, 1, 1, 1.0), [sent(2, 1, 1, None, "kWh", None), sent(2, 1, 1, None, None, "kWh")]
    rows = spark.createDataFrame([same, same, sent(1, 2, 1, 0.0), sent(1, 2, 1, -0.0), *nulls, sent(2, None, 1, 1.0)], SENT)
    runs = [LoadRun(i, "MeterReading", "Delta", dt.datetime(2024, 1, i), None, "", None, "", "", None) for i in (1, 2, 3)]
    found = facts.row_profiles(Warehouse(spark, str(tmp_path)), rows, runs)
    counts = [tuple(found[i][k] for k in ("rows_read", "rows", "null_keys", "distinct_keys")) for i in (1, 2, 3)]
    assert counts == [(4, 2, 0, 2), (3, 3, 1, 2), (0, 0, 0, 0)]


def test_unchanged_energy_comes_as_one_row(spark, sf0001):
    wh = facts.load_fact(spark, sf0001)
    found = energy.energy_states(wh, energy.closing_runs(schedule(spark, sf0001, "MeterReading")))
    both = found.filter("reported IS NOT NULL AND final IS NOT NULL")
    assert found.groupBy("reading_id").count().join(both, "reading_id").filter("count > 1").isEmpty() and both.count() > found.count() / 2
