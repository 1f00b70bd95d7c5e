SELECT bill_year, bill_month, bill_type, coalesce(sum(active_amount), 0)::DECIMAL(25, 2) AS total_amount
FROM billing_data SEMI JOIN recently_processed USING (cycle_id) GROUP BY ALL
