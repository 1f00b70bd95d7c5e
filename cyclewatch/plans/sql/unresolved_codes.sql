SELECT billing_code, bill_type, count(*) AS row_count, count(DISTINCT file_id) AS file_count,
       billing_code IN (SELECT billing_code FROM billing_codes) AS known_under_other_type
FROM sheet_rows ANTI JOIN billing_codes USING (billing_code, bill_type)
WHERE billing_code IS NOT NULL AND bill_type IS NOT NULL GROUP BY billing_code, bill_type
