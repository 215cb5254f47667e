-- The rows of a relation called metrics, scored and segmented within each snapshot.
WITH scored AS (
    SELECT *,
           6 - ntile(5) OVER (peers ORDER BY frequency DESC, customer_id)::INTEGER AS f_score,
           6 - ntile(5) OVER (peers ORDER BY monetary DESC NULLS LAST, customer_id)::INTEGER AS m_score,
           6 - ntile(5) OVER (peers ORDER BY recency NULLS LAST, customer_id)::INTEGER AS r_score
    FROM metrics
    WINDOW peers AS (PARTITION BY snapshot)
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_score,
       CASE WHEN r_score = 5 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 4 AND f_score >= 4 THEN 'Loyal Customers'
            WHEN r_score = 5 AND f_score <= 2 THEN 'New Customers'
            WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk'
            WHEN m_score = 5 THEN 'Big Spenders'
            ELSE 'Others'
       END AS segment
FROM scored
