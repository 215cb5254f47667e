WITH RECURSIVE names AS (
    SELECT stock_code, written_name, sum(quantity) AS quantity
    FROM ${products/sale_lines}
    WHERE price > 0
    GROUP BY stock_code, written_name
), reachable(stock_code, other_code) AS (
    SELECT stock_code, stock_code FROM names
    UNION
    SELECT reachable.stock_code, far.stock_code
    FROM reachable
    JOIN names AS near ON near.stock_code = reachable.other_code
    JOIN names AS far ON far.written_name = near.written_name
), grouped AS (
    SELECT stock_code, min(other_code) AS group_code FROM reachable GROUP BY stock_code
), group_totals AS (
    SELECT group_code, count(DISTINCT stock_code) AS group_size,
           sum(quantity)::BIGINT AS group_quantity
    FROM grouped
    JOIN names USING (stock_code)
    GROUP BY group_code
)
SELECT stock_code, group_code, group_size, group_quantity
FROM grouped
JOIN group_totals USING (group_code)
