WITH totals AS (
    SELECT year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month, country,
           stock_code, description, sum(quantity) AS quantity, sum(total_amount) AS revenue
    FROM ${products/sale_lines}
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT year, month, country,
       row_number() OVER (
           PARTITION BY year, month, country
           ORDER BY revenue DESC NULLS LAST, quantity DESC, stock_code, description
       )::INTEGER AS place,
       stock_code, description, quantity::BIGINT AS total_quantity_sold,
       revenue::DOUBLE AS total_revenue
FROM totals
QUALIFY place <= 5
