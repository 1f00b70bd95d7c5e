SELECT file_id, f.well_named, n.bill_year, n.bill_month, n.cycle_number,
       make_date(n.bill_year, n.bill_month, 1) AS cycle_date,
       printf('%02d-%02d-%04d', n.bill_month, n.cycle_number, n.bill_year) AS cycle_label,
       printf('%04d-%02d', n.bill_year, n.bill_month) AS month_key,
       row_number() OVER (PARTITION BY f.file_path ORDER BY f.created_at DESC, file_id DESC) = 1 AS is_newest
FROM judged_files f LEFT JOIN (FROM judged_files WHERE well_named) n USING (file_id)
