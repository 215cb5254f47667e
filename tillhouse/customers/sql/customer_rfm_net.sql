WITH metrics AS (
    SELECT customer_id,
           date_diff('day', max(invoice_date)::DATE, (max(max(invoice_date)) OVER ())::DATE)::INTEGER
               AS recency,
           count(DISTINCT invoice) AS frequency,
           sum(round(quantity * price::DECIMAL(28, 4), 2))::DOUBLE AS monetary, 0 AS snapshot
    FROM invoice_lines
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT * EXCLUDE (snapshot) FROM ${customers/scored_metrics}
