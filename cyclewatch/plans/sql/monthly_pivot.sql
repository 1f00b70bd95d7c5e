SELECT printf('%04d-%02d', bill_year, bill_month) AS month_key,
       (sum(coalesce(active_amount, 0)) FILTER (bill_type = 'SEC'))::DECIMAL(25, 2) AS sec_total,
       (sum(coalesce(active_amount, 0)) FILTER (bill_type = 'ACR'))::DECIMAL(25, 2) AS acr_total,
       (sum(coalesce(active_amount, 0)) FILTER (bill_type = 'SUB'))::DECIMAL(25, 2) AS sub_total,
       (sum(coalesce(active_amount, 0)) FILTER (bill_type = 'ADD'))::DECIMAL(25, 2) AS add_total
FROM billing_data SEMI JOIN recently_processed USING (cycle_id) WHERE bill_month BETWEEN 1 AND 12
GROUP BY bill_year, bill_month ORDER BY bill_year DESC, bill_month DESC LIMIT 6
