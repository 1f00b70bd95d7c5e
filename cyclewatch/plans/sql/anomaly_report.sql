SELECT row_id, file_id, bill_type, billing_code, active::DOUBLE AS active_amount, average AS rolling_average,
       diff AS active_vs_avg, z AS z_score, if(bill_type IN ('SEC', 'ACR'), listed, description) AS description
FROM scored_rows
LEFT JOIN (SELECT bill_type, billing_code, max(description) AS listed FROM code_descriptions GROUP BY ALL)
    USING (bill_type, billing_code)
WHERE flagged
