WITH invoice_lines AS ${incremental/all_lines}
SELECT year, month, country, sum(total_amount)::DOUBLE AS net_sales,
       count(DISTINCT invoice) AS total_invoice, sum(quantity)::BIGINT AS total_quantity,
       count(line_id) > 0 AS refreshed
FROM ${sales/valued_lines}
GROUP BY year, month, country
