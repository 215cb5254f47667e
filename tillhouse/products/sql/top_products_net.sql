WITH products AS (
    SELECT stock_code, description,
           coalesce(sum(total_amount) FILTER (NOT is_cancelled AND quantity > 0), 0) AS gross,
           coalesce(sum(abs(total_amount)) FILTER (is_cancelled), 0) AS returned
    FROM ${products/cleaned_lines}
    WHERE is_product_code
    GROUP BY stock_code, description
)
SELECT row_number() OVER (ORDER BY gross - returned DESC, stock_code, description)::INTEGER AS place,
       stock_code, description, gross::DOUBLE AS gross_revenue, returned::DOUBLE AS returned_amount,
       (gross - returned)::DOUBLE AS net_revenue
FROM products
QUALIFY place <= 10
