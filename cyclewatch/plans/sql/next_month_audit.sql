SELECT file_id, make_date(bill_year, bill_month, 1) AS cycle_date, total_records, anomaly_count
FROM judged_files
WHERE outcome = 'stored' AND bill_year * 12 + bill_month
      = (SELECT max(bill_year * 12 + bill_month) + 1 FROM billing_cycles WHERE bill_month BETWEEN 1 AND 12)
