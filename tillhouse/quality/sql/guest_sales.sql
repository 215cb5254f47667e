SELECT year, month, count(*) AS line_count, count(*) - count(customer_id) AS guest_lines,
       coalesce(sum(total_amount), 0)::DOUBLE AS net_sales,
       coalesce(sum(total_amount) FILTER (customer_id IS NULL), 0)::DOUBLE AS guest_net_sales,
       CASE WHEN net_sales > 0 THEN guest_net_sales / net_sales END AS guest_share
FROM ${sales/valued_lines}
GROUP BY year, month
