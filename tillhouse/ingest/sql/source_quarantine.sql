SELECT file_name, line_no,
       CASE WHEN len(fields) <> 8 THEN 'field_count'
            WHEN fields[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
            WHEN fields[5] IS NOT NULL AND invoice_date IS NULL THEN 'invoice_date'
            WHEN fields[6] IS NOT NULL AND price IS NULL THEN 'price'
            WHEN fields[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
       END AS reason,
       text AS record
FROM ${ingest/judged_records}
WHERE reason IS NOT NULL
