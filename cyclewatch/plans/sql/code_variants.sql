WITH unknown AS (
    SELECT billing_code, bill_type, count(*) AS row_count
    FROM sheet_rows ANTI JOIN billing_codes USING (billing_code, bill_type) GROUP BY ALL
)
SELECT u.*, m.code_id, m.billing_code AS master_code, m.bill_type AS master_type
FROM unknown u
JOIN billing_codes m ON lower(trim(u.billing_code, ' ')) = lower(trim(m.billing_code, ' '))
                    AND lower(trim(u.bill_type, ' ')) = lower(trim(m.bill_type, ' '))
QUALIFY row_number() OVER (PARTITION BY u.billing_code, u.bill_type ORDER BY m.code_id) = 1
