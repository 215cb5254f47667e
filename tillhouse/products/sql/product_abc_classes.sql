WITH products AS (
    SELECT stock_code, description, sum(total_amount) AS revenue
    FROM ${products/sale_lines}
    GROUP BY stock_code, description
    HAVING revenue > 0
), running AS (
    SELECT *, row_number() OVER best_first AS place, sum(revenue) OVER best_first AS up_to_here,
           sum(revenue) OVER () AS overall
    FROM products
    WINDOW best_first AS (ORDER BY revenue DESC, stock_code, description)
)
SELECT stock_code, description, revenue::DOUBLE AS total_revenue, place,
       up_to_here::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN up_to_here - revenue < 0.80 * overall THEN 'A'
            WHEN up_to_here - revenue < 0.95 * overall THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM running
