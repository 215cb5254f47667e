WITH days AS (
    SELECT DISTINCT customer_id, invoice_date::DATE AS day
    FROM ${customers/purchases}
    WHERE invoice_date IS NOT NULL
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap,
           max(day) OVER () - day AS age
    FROM days
)
SELECT customer_id, count(*) AS purchase_days, median(gap) AS median_gap,
       max(gap)::INTEGER AS longest_gap, min(age)::INTEGER AS recency,
       min(age) > 2 * median(gap) AS is_overdue
FROM gaps
GROUP BY customer_id
HAVING count(*) >= 3
