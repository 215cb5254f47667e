-- Every record of the source files with the Bronze types.
SELECT file_name, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM ${ingest/judged_records}
