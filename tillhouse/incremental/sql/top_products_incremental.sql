WITH invoice_lines AS ${incremental/all_lines}
SELECT * FROM ${products/top_products}
