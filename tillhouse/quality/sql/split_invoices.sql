SELECT invoice, count(DISTINCT [year, month]) AS months, count(DISTINCT [country]) AS countries,
       count(DISTINCT [customer_id]) AS customers, count(*) AS line_count,
       coalesce(sum(total_amount), 0)::DOUBLE AS net_sales
FROM ${sales/valued_lines}
WHERE invoice IS NOT NULL
GROUP BY invoice
HAVING months > 1 OR countries > 1 OR customers > 1
