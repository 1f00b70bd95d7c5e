WITH cents AS (
    SELECT *, try_cast(round(amounts[6], 2) AS DECIMAL(15, 2)) AS amount,
           billing_code IS DISTINCT FROM 'Grand Total' AS is_detail
    FROM parsed_rows
)
SELECT row_id, file_id, sheet_name, amount AS stated_total, count(*) FILTER (is_detail) OVER sheet AS detail_rows,
       coalesce(sum(amount) FILTER (is_detail) OVER sheet, 0)::DECIMAL(25, 2) AS detail_total,
       (stated_total - detail_total)::DECIMAL(25, 2) AS difference, coalesce(difference = 0, false) AS balanced
FROM cents WINDOW sheet AS (PARTITION BY file_id, sheet_name) QUALIFY NOT is_detail
