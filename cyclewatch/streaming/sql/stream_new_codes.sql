SELECT billing_code, bill_type, count(*) AS occurrences, min(row_id) AS first_row_id,
       arg_min(file_id, row_id) AS first_file_id, arg_max(description, row_id) FILTER (description <> '') AS description
FROM sheet_rows ANTI JOIN billing_codes USING (billing_code, bill_type)
WHERE billing_code IS NOT NULL AND bill_type IS NOT NULL GROUP BY ALL
