SELECT row_id, file_id, bill_type, billing_code, diff AS active_vs_avg
FROM scored_rows
JOIN (VALUES ('SEC', 50000), ('ACR', 25000), ('SUB', 50000), ('ADD', 25000)) limits(bill_type, dollars)
    USING (bill_type)
WHERE NOT incomplete AND (abs(scaled) >= dollars * months AND 4 * abs(scaled) >= abs(history)
                          OR billing_code = 'Grand Total' OR dropped OR is_new)
