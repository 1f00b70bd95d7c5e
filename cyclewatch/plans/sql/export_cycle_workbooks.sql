WITH sized AS (
    SELECT cycle_id, printf('%02d-%02d-%04d', c.bill_month, c.cycle_number, c.bill_year) AS label,
           count(record_id) AS records
    FROM billing_cycles c LEFT JOIN billing_data USING (cycle_id) GROUP BY ALL
), volumes AS (
    SELECT *, unnest(range(0, greatest(records, 1), 1048575)) AS written_before FROM sized
)
SELECT cycle_id,
       'Full_Cycle_Data_' || label || '_' || cycle_id
           || if(written_before > 0, '_part' || (written_before // 1048575 + 1), '') || '.xlsx' AS file_name,
       least(records - written_before, 1048575) AS data_rows
FROM volumes
