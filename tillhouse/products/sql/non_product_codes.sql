SELECT stock_code, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
       sum(total_amount)::DOUBLE AS total_amount
FROM ${products/cleaned_lines}
WHERE NOT is_product_code
GROUP BY stock_code
