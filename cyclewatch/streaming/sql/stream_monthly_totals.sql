SELECT bill_year, bill_month, bill_type, count(*) AS record_count, count(*) FILTER (breach) AS breach_count,
       coalesce(sum(active_amount), 0)::DECIMAL(25, 2) AS total_amount
FROM scored_records GROUP BY ALL
