WITH invoice_lines AS ${incremental/all_lines}
SELECT * FROM ${customers/customer_rfm}
