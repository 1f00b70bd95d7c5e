-- The billed total of each bill type and valid month, without total rows.
SELECT bill_type, bill_year, bill_month, make_date(bill_year, bill_month, 1) AS month_start,
       coalesce(sum(active_amount), 0)::DECIMAL(25, 2) AS total_amount
FROM billing_data WHERE bill_month BETWEEN 1 AND 12 AND billing_code <> 'Grand Total' GROUP BY ALL
