WITH tested AS (
    SELECT *,
           coalesce(abs(z) > (SELECT in_force FROM current_settings WHERE config_name = 'z_score_threshold'), false)
               AS z_hit,
           coalesce(abs(scaled) > abs(history)
               * (SELECT in_force FROM current_settings WHERE config_name = 'percent_change_threshold'), false)
               AS pct_hit
    FROM scored_records
)
SELECT record_id, z AS z_score, z_hit, pct_hit, z_hit OR pct_hit OR dropped OR is_new AS is_anomaly FROM tested
