SELECT count(DISTINCT (stock_code, description)) AS products,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity_sold,
       coalesce(sum(total_amount), 0)::DOUBLE AS total_revenue
FROM ${products/sale_lines}
