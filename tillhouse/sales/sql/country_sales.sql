SELECT country, sum(total_amount)::DOUBLE AS net_sales,
       count(DISTINCT invoice) AS total_invoice, sum(quantity)::BIGINT AS total_quantity
FROM ${sales/valued_lines}
GROUP BY country
