SELECT record_id, average AS rolling_average, diff AS active_vs_avg,
       nullif(diff / average, 'nan'::DOUBLE) AS pct_vs_avg, (active_amount - amount_1_ago)::DOUBLE AS mom_change,
       nullif(mom_change / amount_1_ago::DOUBLE, 'nan'::DOUBLE) AS pct_mom, dropped AS drop_to_zero,
       dropped AND len([x FOR x IN past IF x <> 0]) > 0 AS drop_after_nonzero, is_new AS new_code
FROM scored_records
