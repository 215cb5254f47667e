WITH aged AS (
    SELECT *, date_diff('day', invoice_date::DATE, (max(invoice_date) OVER ())::DATE) AS age
    FROM ${sales/valued_lines}
), countries AS (
    SELECT country,
           coalesce(sum(total_amount) FILTER (age < 365), 0) AS recent,
           coalesce(sum(total_amount) FILTER (age >= 365), 0) AS earlier,
           count(DISTINCT customer_id) FILTER (age < 365) AS recent_customers,
           count(DISTINCT customer_id) FILTER (age >= 365) AS prior_customers
    FROM aged
    WHERE age < 730
    GROUP BY country
)
SELECT country, recent::DOUBLE AS recent_sales, earlier::DOUBLE AS prior_sales,
       recent_customers, prior_customers,
       CASE WHEN earlier > 0 THEN (recent - earlier)::DOUBLE / earlier::DOUBLE END AS growth
FROM countries
