-- Delivered files with the cycle in their name, their outcome and their counts.
WITH named AS (
    SELECT *, regexp_extract(string_split(file_path, '/')[-1], 'Billing_Cycle_(\d\d)-(\d\d?)-(\d{4})',
                             ['m', 'c', 'y']) AS parts,
           try_cast(parts['m'] AS INT) AS bill_month, try_cast(parts['c'] AS INT) AS cycle_number,
           try_cast(parts['y'] AS INT) AS bill_year,
           coalesce(bill_month BETWEEN 1 AND 12 AND cycle_number BETWEEN 1 AND 30, false) AS well_named
    FROM cycle_files
), counted AS (
    SELECT file_id, count(*) AS n, count(*) FILTER (flagged) AS hits, bool_or(incomplete) AS broken
    FROM scored_rows GROUP BY file_id
)
SELECT named.*, coalesce(n, 0) AS total_records, coalesce(hits, 0) AS anomaly_count,
       CASE WHEN NOT well_named THEN 'skipped' WHEN broken THEN 'failed' ELSE 'stored' END AS outcome
FROM named LEFT JOIN counted USING (file_id)
