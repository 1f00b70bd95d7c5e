WITH judged AS (
    SELECT *, CASE WHEN abs(scaled) >= dollars * months AND 4 * abs(scaled) >= abs(history) THEN 'threshold'
                   WHEN billing_code = 'Grand Total' THEN 'grand_total'
                   WHEN dropped THEN 'drop_to_zero' WHEN is_new THEN 'new_code' END AS reason
    FROM scored_rows
    JOIN (VALUES ('Single Event Charges', 'SEC', 50000), ('Account Corrections', 'ACR', 25000),
                 ('Subscription Plans', 'SUB', 50000), ('Line Add-ons', 'ADD', 25000)
         ) sheets(sheet_name, audit_type, dollars) USING (sheet_name)
)
SELECT row_id, file_id, audit_type, billing_code, diff AS active_vs_avg, reason IS NOT NULL AS is_anomaly, reason
FROM judged
