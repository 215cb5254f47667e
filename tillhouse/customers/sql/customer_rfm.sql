WITH metrics AS (SELECT *, 0 AS snapshot FROM ${customers/customer_totals})
SELECT * EXCLUDE (last_purchase, snapshot) FROM ${customers/scored_metrics}
