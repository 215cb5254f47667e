-- Every record with its position, its text, its fields as written and its typed values.
WITH invoice_text AS (
    SELECT file_name, line_no, text, fields,
           fields[1] AS invoice, fields[2] AS stock_code, fields[3] AS description,
           fields[4] AS quantity, fields[5] AS invoice_date, fields[6] AS price,
           fields[7] AS customer_id, fields[8] AS country
    FROM ${ingest/split_lines}
    WHERE is_record
)
SELECT * FROM ${ingest/typed_text}
