SELECT code_id, count(record_id) AS total_occurrences, count(*) FILTER (flagged) AS anomaly_count,
       min(try(make_date(bill_year, bill_month, 1))) AS first_month,
       max(try(make_date(bill_year, bill_month, 1))) AS last_month
FROM billing_codes LEFT JOIN scored_records USING (code_id) GROUP BY code_id
