WITH movements AS ${products/customer_movements},
came_back AS (
    SELECT customer_id, stock_code, invoice AS return_invoice, invoice_date AS return_date,
           coalesce(sum(abs(quantity::BIGINT)), 0)::BIGINT AS returned_quantity
    FROM movements
    WHERE is_cancelled
    GROUP BY ALL
), sales AS (
    SELECT customer_id, stock_code, max(invoice) AS sale_invoice, invoice_date AS sale_date
    FROM movements
    WHERE NOT is_cancelled
    GROUP BY ALL
)
SELECT came_back.*, sale_invoice, sale_date,
       (return_date::DATE - sale_date::DATE)::INTEGER AS days_to_return
FROM came_back
ASOF LEFT JOIN sales
    ON sales.customer_id = came_back.customer_id AND sales.stock_code = came_back.stock_code
    AND return_date >= sale_date
