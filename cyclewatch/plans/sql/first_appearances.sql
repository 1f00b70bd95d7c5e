SELECT billing_code, bill_type, cycle_id, c.bill_year, c.bill_month, bool_or(is_new) AS marked_new
FROM scored_records JOIN billing_cycles c USING (cycle_id)
GROUP BY billing_code, bill_type, cycle_id, c.bill_year, c.bill_month, c.cycle_number
QUALIFY 1 = row_number() OVER (
    PARTITION BY billing_code, bill_type ORDER BY c.bill_year, c.bill_month, c.cycle_number, cycle_id)
