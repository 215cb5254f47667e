WITH products AS (
    SELECT stock_code, description,
           sum(if(NOT is_cancelled AND quantity > 0, quantity, 0))::BIGINT AS sold_quantity,
           sum(if(is_cancelled, abs(quantity::BIGINT), 0))::BIGINT AS cancelled_quantity,
           count(DISTINCT invoice) FILTER (NOT is_cancelled) AS successful_invoices,
           count(DISTINCT invoice) FILTER (is_cancelled) AS cancelled_invoices,
           sold_quantity + cancelled_quantity AS total_quantity_related
    FROM ${products/cleaned_lines}
    WHERE is_product_code
    GROUP BY stock_code, description
), rated AS (
    SELECT *, coalesce((20000 * cancelled_quantity + total_quantity_related)
                       // nullif(2 * total_quantity_related, 0), 0) AS basis_points
    FROM products
)
SELECT * EXCLUDE (basis_points), basis_points / 10000 AS cancellation_rate,
       basis_points / 100 AS cancellation_rate_percent
FROM rated
