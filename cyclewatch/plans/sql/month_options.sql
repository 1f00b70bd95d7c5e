SELECT strftime(month_start, '%Y-%m') AS month_key, strftime(month_start, '%B %Y') AS month_label,
       (row_number() OVER (ORDER BY month_start))::INT AS position
FROM (
    SELECT DISTINCT make_date(bill_year, bill_month, 1) AS month_start
    FROM billing_cycles SEMI JOIN billing_data USING (cycle_id) WHERE bill_month BETWEEN 1 AND 12
)
