WITH winners AS (
    SELECT file_path, file_id FROM judged_files WHERE outcome = 'stored' AND total_records > 0
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY created_at DESC, file_id DESC) = 1
), old AS (
    SELECT record_id, file_id, billing_code, bill_type,
           count(*) OVER (PARTITION BY cycle_id, billing_code, bill_type) AS twins
    FROM winners JOIN billing_cycles USING (file_path) JOIN billing_data USING (cycle_id)
), matched AS (
    SELECT anomaly_id, file_id, status, twins, count(row_id) AS candidates, min(row_id) AS candidate
    FROM (SELECT anomaly_id, record_id, status FROM anomaly_cases) JOIN old USING (record_id)
    LEFT JOIN sheet_rows USING (file_id, billing_code, bill_type) GROUP BY ALL
), decided AS (
    SELECT *, CASE WHEN candidates = 0 THEN 'unmatched'
                   WHEN candidates > 1 OR twins > 1 OR count(*) OVER (PARTITION BY candidate) > 1 THEN 'ambiguous'
                   ELSE 'relinked' END AS outcome
    FROM matched
)
SELECT anomaly_id, file_id, candidates, outcome, if(outcome = 'relinked', candidate, NULL) AS row_id, status,
       (SELECT count(*) FROM analyst_notes n WHERE n.anomaly_id = decided.anomaly_id) AS note_count
FROM decided
