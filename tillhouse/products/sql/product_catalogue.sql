WITH sales AS ${products/sale_lines},
usual_names AS (
    SELECT stock_code, written_name AS usual_name
    FROM sales
    WHERE written_name IS NOT NULL
    GROUP BY stock_code, written_name
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, written_name) = 1
)
SELECT stock_code, coalesce(usual_name, 'Unknown Product') AS description,
       count(DISTINCT written_name) AS description_count,
       sum(quantity)::BIGINT AS total_quantity_sold,
       min(invoice_date) AS first_sold, max(invoice_date) AS last_sold,
       ((max(max(invoice_date)) OVER ())::DATE - max(invoice_date)::DATE)::INTEGER AS idle_days
FROM sales
LEFT JOIN usual_names USING (stock_code)
GROUP BY stock_code, usual_name
