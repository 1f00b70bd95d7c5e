WITH limited AS (
    SELECT r.*, d.in_force AS dollars, p.in_force AS fraction,
           (SELECT in_force FROM current_settings WHERE config_name = 'z_score_threshold') AS z_limit,
           (SELECT in_force FROM current_settings WHERE config_name = 'percent_change_threshold') AS change_limit
    FROM scored_rows r
    LEFT JOIN current_settings d ON d.config_name = lower(bill_type) || '_absolute_threshold'
    LEFT JOIN current_settings p ON p.config_name = lower(bill_type) || '_percent_threshold'
    WHERE file_id IN (SELECT file_id FROM judged_files WHERE outcome = 'stored')
)
SELECT row_id, file_id,
       coalesce(dropped OR is_new OR abs(z) > z_limit OR abs(scaled) > abs(history) * change_limit, false)
           AS statistical_flag,
       bill_type IN ('SEC', 'SUB', 'ACR', 'ADD') AND coalesce(dropped OR is_new OR billing_code = 'Grand Total'
           OR abs(scaled) >= dollars * months AND abs(scaled) >= abs(history) * fraction, false) AS business_flag
FROM limited
