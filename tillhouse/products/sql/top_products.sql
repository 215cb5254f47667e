SELECT stock_code, description, sum(quantity)::BIGINT AS total_quantity_sold,
       sum(total_amount)::DOUBLE AS total_revenue, count(DISTINCT invoice) AS total_invoices,
       dense_rank() OVER (ORDER BY sum(total_amount) DESC NULLS LAST, sum(quantity) DESC)::INTEGER
           AS revenue_rank,
       dense_rank() OVER (ORDER BY sum(quantity) DESC, sum(total_amount) DESC NULLS LAST)::INTEGER
           AS quantity_rank
FROM ${products/sale_lines}
GROUP BY stock_code, description
