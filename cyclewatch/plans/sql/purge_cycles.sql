WITH cycles AS (SELECT cycle_id FROM billing_cycles WHERE status = 'void'),
records AS (SELECT record_id FROM billing_data WHERE cycle_id IN (FROM cycles)),
cases AS (SELECT anomaly_id FROM anomaly_cases WHERE cycle_id IN (FROM cycles) OR record_id IN (FROM records)),
notes AS (
    SELECT note_id, cycle_id IN (FROM cycles) AS by_cycle, anomaly_id IN (FROM cases) AS by_case FROM analyst_notes
)
SELECT 'billing_cycles' AS table_name, cycle_id AS row_id, 'deleted' AS action FROM cycles
UNION ALL SELECT 'billing_data', record_id, 'deleted' FROM records
UNION ALL SELECT 'anomaly_cases', anomaly_id, 'deleted' FROM cases
UNION ALL
SELECT 'analyst_notes', note_id,
       CASE WHEN by_cycle AND by_case THEN 'both_unlinked' WHEN by_cycle THEN 'cycle_unlinked' ELSE 'case_unlinked' END
FROM notes WHERE by_cycle OR by_case
UNION ALL SELECT 'processing_log', log_id, 'cycle_unlinked' FROM processing_log WHERE cycle_id IN (FROM cycles)
