WITH winners AS (
    SELECT file_path, file_id FROM judged_files WHERE outcome = 'stored' AND total_records > 0
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY created_at DESC, file_id DESC) = 1
)
SELECT file_path, if(file_path IN (SELECT file_path FROM billing_cycles), 'replaced', 'inserted') AS action, file_id,
       count(*) AS total_records,
       coalesce(sum(try_cast(round(amounts[6], 2) AS DECIMAL(15, 2))), 0)::DECIMAL(25, 2) AS total_amount
FROM winners JOIN parsed_rows USING (file_id) GROUP BY file_path, file_id
UNION ALL
SELECT file_path, 'kept', NULL, count(record_id), coalesce(sum(active_amount), 0)::DECIMAL(25, 2)
FROM billing_cycles ANTI JOIN winners USING (file_path) LEFT JOIN billing_data USING (cycle_id)
WHERE file_path IS NOT NULL GROUP BY file_path
