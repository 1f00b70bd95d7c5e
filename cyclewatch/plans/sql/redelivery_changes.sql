WITH lines AS (
    SELECT false AS is_file, cycle_id AS id, billing_code, bill_type, active_amount AS amount FROM billing_data
    UNION ALL
    SELECT true, file_id, billing_code, bill_type, try_cast(round(amounts[6], 2) AS DECIMAL(15, 2)) FROM parsed_rows
), deliveries AS (
    SELECT false AS is_file, cycle_id AS id, file_path, processed_at AS arrived FROM billing_cycles
    UNION ALL SELECT true, file_id, file_path, created_at FROM cycle_files
), pairs AS (
    SELECT id AS file_id, lag(is_file) OVER path AS after_file, lag(id) OVER path AS previous
    FROM deliveries SEMI JOIN lines USING (is_file, id)
    WINDOW path AS (PARTITION BY file_path ORDER BY is_file, arrived NULLS FIRST, id)
    QUALIFY is_file AND previous IS NOT NULL
), sides AS (
    SELECT *, false AS is_new FROM pairs JOIN lines ON is_file = after_file AND id = previous
    UNION ALL SELECT *, true FROM pairs JOIN lines ON is_file AND id = file_id
), compared AS (
    SELECT file_id, billing_code, bill_type, after_file, previous,
           count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
           coalesce(sum(amount) FILTER (NOT is_new), 0)::DECIMAL(25, 2) AS old_amount,
           coalesce(sum(amount) FILTER (is_new), 0)::DECIMAL(25, 2) AS new_amount
    FROM sides WHERE billing_code IS NOT NULL AND bill_type IS NOT NULL GROUP BY ALL
)
SELECT file_id, billing_code, bill_type,
       if(after_file, NULL, previous) AS previous_cycle_id, if(after_file, previous, NULL) AS previous_file_id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change_type,
       old_rows, new_rows, old_amount, new_amount
FROM compared WHERE old_rows <> new_rows OR old_amount <> new_amount
