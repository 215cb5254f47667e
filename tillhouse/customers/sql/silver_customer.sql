WITH invoice_lines AS ${ingest/typed_text}
SELECT * FROM ${customers/purchases}
