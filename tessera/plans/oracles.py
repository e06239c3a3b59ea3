"""SQL statements of what some reports return, over the extract tables
registered as views under their names. Tests compare the Spark jobs with them
(DuckDB dialect)."""

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'asset_snapshots' AS table_name, run_id,
       concat_ws('|', coalesce(system_code, ''), coalesce(asset_number, '')) AS key_text, count(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM asset_snapshots) GROUP BY run_id, system_code, asset_number
HAVING count(*) >= 2 OR system_code IS NULL OR asset_number IS NULL
UNION ALL
SELECT 'asset_status_snapshots', run_id,
       concat_ws('|', coalesce(asset_source, ''), coalesce(asset_number, ''), coalesce(status_code, '')), count(*)
FROM (SELECT DISTINCT * FROM asset_status_snapshots) GROUP BY run_id, asset_source, asset_number, status_code
HAVING count(*) >= 2 OR asset_source IS NULL OR asset_number IS NULL OR status_code IS NULL
UNION ALL
SELECT 'asset_links', run_id, concat_ws('|', coalesce(system_code, ''), coalesce(child_asset_number, '')), count(*)
FROM (SELECT DISTINCT * FROM asset_links) GROUP BY run_id, system_code, child_asset_number
HAVING count(*) >= 2 OR system_code IS NULL OR child_asset_number IS NULL
UNION ALL
SELECT 'site_codes', run_id, coalesce(site_code, ''), count(*)
FROM (SELECT DISTINCT * FROM site_codes) GROUP BY run_id, site_code
HAVING count(*) >= 2 OR site_code IS NULL
UNION ALL
SELECT 'work_orders', run_id, concat_ws('|', coalesce(system_code, ''), coalesce(work_order_no, '')), count(*)
FROM (SELECT DISTINCT * FROM work_orders) GROUP BY run_id, system_code, work_order_no
HAVING count(*) >= 2 OR system_code IS NULL OR work_order_no IS NULL
UNION ALL
SELECT 'meter_readings', run_id, coalesce(CAST(reading_id AS VARCHAR), ''), count(*)
FROM (SELECT DISTINCT * FROM meter_readings) GROUP BY run_id, reading_id
HAVING count(*) >= 2 OR reading_id IS NULL
"""

LATE_READING_COUNTS_SQL = """
WITH runs AS (
  SELECT r.run_id,
         (SELECT max(p.effective_at) FROM load_runs p
           WHERE p.object_name = 'MeterReading' AND p.run_id < r.run_id AND p.effective_at < r.effective_at) AS p
  FROM load_runs r WHERE r.object_name = 'MeterReading'
)
SELECT runs.run_id,
       count(m.reading_at) AS "rows",
       count(*) FILTER (WHERE m.reading_at < runs.p) AS late_rows,
       count(*) FILTER (WHERE m.quality_code = 'C') AS corrections
FROM runs LEFT JOIN meter_readings m ON m.run_id = runs.run_id
GROUP BY runs.run_id
"""

STATUS_DIFF_BY_VALUE_SQL = """
WITH runs AS (
  SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev FROM load_runs WHERE object_name = 'AssetStatus'
)
SELECT DISTINCT r.run_id, s.asset_source, s.asset_number, s.status_code, s.status_attribute
FROM runs r JOIN asset_status_snapshots s ON s.run_id = r.run_id
WHERE r.prev IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM asset_status_snapshots p WHERE p.run_id = r.prev
                  AND p.asset_source IS NOT DISTINCT FROM s.asset_source AND p.asset_number IS NOT DISTINCT FROM s.asset_number
                  AND p.status_code IS NOT DISTINCT FROM s.status_code AND p.status_attribute IS NOT DISTINCT FROM s.status_attribute)
  AND EXISTS (SELECT 1 FROM asset_status_snapshots p WHERE p.run_id = r.prev
              AND p.asset_source = s.asset_source AND p.asset_number = s.asset_number AND p.status_code = s.status_code)
"""

METER_EXTRACT_QUARANTINE_SQL = """
SELECT run_id, reading_id,
       CASE WHEN reading_id IS NULL THEN 'reading_id' WHEN system_code IS NULL THEN 'system_code'
            WHEN asset_number IS NULL THEN 'asset_number' WHEN meter_type IS NULL THEN 'meter_type'
            WHEN reading_at IS NULL THEN 'reading_at' WHEN unit IS NULL THEN 'unit'
            WHEN received_at IS NULL THEN 'received_at' END AS failed_column
FROM meter_readings
WHERE reading_id IS NULL OR system_code IS NULL OR asset_number IS NULL OR meter_type IS NULL
   OR reading_at IS NULL OR unit IS NULL OR received_at IS NULL
"""

ASSET_BUSINESS_KEYS_SQL = """
SELECT DISTINCT s.system_key, 'Asset' AS domain_code, 'asset_mk' AS mk_column_name, 'asset_number' AS bk_column_name,
       a.asset_number AS bk_string, NULL AS bk_hash
FROM asset_snapshots a JOIN source_systems s ON s.system_code = a.system_code
WHERE a.asset_number IS NOT NULL
"""

WORK_ORDER_FACT_SNAPSHOT_SQL = """
WITH last_full AS (
  SELECT run_id, session_no FROM load_runs
  WHERE object_name = 'WorkOrder' AND lower(load_mode) IN ('full', 'initial')
  ORDER BY run_id DESC LIMIT 1
)
SELECT DISTINCT w.system_code, w.work_order_no, w.asset_number, w.order_status, w.priority, w.description,
       w.opened_at, w.closed_at, w.labour_hours, w.cost_amount, w.changed_at, l.session_no AS dw_session_no
FROM work_orders w JOIN last_full l ON w.run_id = l.run_id
"""

CROSS_SYSTEM_SYSTEMS_SQL = """
SELECT asset_number, list_sort(list(DISTINCT system_code)) AS systems
FROM asset_snapshots WHERE asset_number IS NOT NULL
GROUP BY asset_number HAVING count(DISTINCT system_code) >= 2
"""

ORACLE_SQL = {
    "late_reading_counts": LATE_READING_COUNTS_SQL,
    "meter_extract_quarantine": METER_EXTRACT_QUARANTINE_SQL,
}
