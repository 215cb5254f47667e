WITH sales AS (
    SELECT * FROM ${products/sale_lines} WHERE price > 0
), sorted AS (
    SELECT stock_code, list(price::DECIMAL(28, 4) ORDER BY price) AS prices FROM sales GROUP BY ALL
), medians AS (
    SELECT stock_code, (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) * 0.5 AS middle
    FROM sorted
)
SELECT invoice, stock_code, invoice_date, quantity, price, middle::DOUBLE AS median_price
FROM sales
JOIN medians USING (stock_code)
WHERE price >= 10 * middle OR price <= 0.1 * middle
