WITH loads AS (
    SELECT cycle_id, count(*) AS record_count, coalesce(sum(active_amount), 0)::DECIMAL(25, 2) AS total_amount,
           list_sort(list(to_json((bill_year, bill_month, cycle_number, billing_code, bill_type, amount_5_ago,
               amount_4_ago, amount_3_ago, amount_2_ago, amount_1_ago, active_amount))::VARCHAR)) AS content
    FROM billing_data GROUP BY cycle_id
)
SELECT cycle_id, first(cycle_id) OVER (PARTITION BY content ORDER BY stands NULLS LAST, cycle_id) AS original_cycle_id,
       record_count, total_amount
FROM loads
LEFT JOIN (SELECT cycle_id, true AS stands FROM billing_cycles WHERE status IS DISTINCT FROM 'void') USING (cycle_id)
QUALIFY cycle_id <> original_cycle_id
