SELECT record_id, bill_type, a.in_force::DOUBLE AS absolute_limit, p.in_force::DOUBLE AS percent_limit,
       CASE WHEN abs(scaled) >= a.in_force * months AND abs(scaled) >= p.in_force * abs(history) THEN 'threshold'
            WHEN billing_code = 'Grand Total' THEN 'grand_total'
            WHEN dropped THEN 'drop_to_zero' WHEN is_new THEN 'new_code' END AS reason
FROM scored_records
JOIN current_settings a ON a.config_name = lower(bill_type) || '_absolute_threshold'
JOIN current_settings p ON p.config_name = lower(bill_type) || '_percent_threshold'
WHERE dollars IS NOT NULL AND reason IS NOT NULL
