WITH months AS (
    SELECT stock_code, year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month,
           sum(if(NOT is_cancelled AND quantity > 0, quantity, 0))::BIGINT AS sold_quantity,
           sum(if(is_cancelled, abs(quantity::BIGINT), 0))::BIGINT AS returned_quantity,
           -sum(if(NOT is_cancelled AND quantity < 0, quantity, 0))::BIGINT AS written_off_quantity,
           sold_quantity + written_off_quantity - returned_quantity AS net_outflow
    FROM ${products/cleaned_lines}
    WHERE is_product_code AND invoice IS NOT NULL AND quantity IS NOT NULL
      AND invoice_date IS NOT NULL
    GROUP BY stock_code, year, month
)
SELECT *,
       (sum(net_outflow) OVER (PARTITION BY stock_code ORDER BY year, month))::BIGINT
           AS running_outflow
FROM months
