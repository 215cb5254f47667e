WITH spend AS (
    SELECT segment, upper(trim(stock_code, ' ')) AS code, sum(total_amount) AS revenue,
           count(DISTINCT customer_id) AS customers
    FROM ${customers/purchases}
    JOIN ${customers/customer_rfm} USING (customer_id)
    WHERE code NOT IN ('', 'POST', 'M', 'BANK CHARGES', 'DOT', 'C2')
    GROUP BY segment, code
)
SELECT segment,
       row_number() OVER (PARTITION BY segment ORDER BY spend.revenue DESC, code)::INTEGER AS place,
       code AS stock_code, revenue::DOUBLE AS revenue, customers
FROM spend
QUALIFY place <= 10
