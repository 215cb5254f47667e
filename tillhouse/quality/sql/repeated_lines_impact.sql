WITH marked AS (
    SELECT invoice_date, coalesce(quantity * price::DECIMAL(28, 4), 0) AS amount,
           row_number() OVER (
               PARTITION BY invoice, stock_code, description, quantity, invoice_date, price,
                            customer_id, country
           ) > 1 AS is_surplus
    FROM invoice_lines
)
SELECT year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month,
       count(*) AS line_count, count(*) FILTER (is_surplus) AS surplus_lines,
       sum(amount)::DOUBLE AS net_sales,
       coalesce(sum(amount) FILTER (is_surplus), 0)::DOUBLE AS surplus_amount,
       (sum(amount) FILTER (NOT is_surplus))::DOUBLE AS distinct_net_sales
FROM marked
GROUP BY ALL
