SELECT record_id, (active_amount - amount_1_ago)::DECIMAL(16, 2) AS mom_change,
       if(amount_1_ago > 0, coalesce(mom_change::DOUBLE / amount_1_ago::DOUBLE, 0), 0) AS mom_percent,
       least(1, (abs(coalesce(mom_change::DOUBLE, 0)) / 100000 + 10 * abs(mom_percent)) / 2) AS alarm_weight,
       CASE WHEN NOT has_case THEN 'normal' WHEN round(alarm_weight, 14) > 0.8 THEN 'critical'
            WHEN round(alarm_weight, 14) > 0.6 THEN 'high' WHEN round(alarm_weight, 14) > 0.4 THEN 'medium'
            ELSE 'low' END AS band
FROM reviewed_records
