WITH verdicts AS (
    SELECT *, dollars IS NOT NULL AND (over_limits OR billing_code = 'Grand Total' OR dropped OR is_new) AS business
    FROM scored_records
)
SELECT bill_type, count(*) FILTER (flagged AND business) AS both_rules,
       count(*) FILTER (flagged AND NOT business) AS statistical_only,
       count(*) FILTER (business AND NOT flagged) AS business_only,
       count(*) FILTER (NOT flagged AND NOT business) AS neither
FROM verdicts GROUP BY bill_type
