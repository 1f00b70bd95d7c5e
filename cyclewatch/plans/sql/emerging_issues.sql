WITH dated AS (
    SELECT *, bill_year * 12 + bill_month >= max(bill_year * 12 + bill_month) OVER () - 2 AS recent
    FROM reviewed_records WHERE bill_month BETWEEN 1 AND 12
)
SELECT billing_code, bill_type, count(*) FILTER (recent) AS recent_records,
       count(*) FILTER (recent AND has_case) AS recent_cases, count(*) FILTER (NOT recent) AS earlier_records,
       count(*) FILTER (NOT recent AND has_case) AS earlier_cases
FROM dated GROUP BY ALL
HAVING recent_cases >= 2 AND earlier_records > 0
   AND recent_cases * earlier_records >= 2 * earlier_cases * recent_records
