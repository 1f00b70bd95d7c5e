WITH cells AS (
    SELECT file_id,
           unnest(['bill_year', 'bill_month', 'cycle_number', 'bill_type', 'billing_code', 'active_amount'])
               AS column_name,
           unnest([bill_year IS NULL, bill_month IS NULL, cycle_number IS NULL, bill_type IS NULL,
                   billing_code IS NULL, amounts[6] IS NULL]) AS missing
    FROM parsed_rows
)
SELECT file_id, column_name, count(*) FILTER (missing) AS missing_rows, count(*) AS total_rows
FROM cells GROUP BY ALL HAVING missing_rows > 0
