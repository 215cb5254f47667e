WITH dated AS (
    SELECT *, date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM ${customers/purchases}
    WHERE invoice_date IS NOT NULL
), cohorts AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort
)
SELECT year(cohort)::INTEGER AS cohort_year, month(cohort)::INTEGER AS cohort_month,
       date_diff('month', cohort, invoice_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(total_amount)::DOUBLE AS revenue
FROM dated
JOIN cohorts USING (cohort)
GROUP BY cohort, months_since, cohort_size
