WITH readings AS (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS metric,
           unnest([r_score, f_score, m_score]) AS score,
           unnest([recency, frequency, monetary]) AS reading
    FROM ${customers/customer_rfm}
)
SELECT metric, score, count(*) AS customers, min(reading) AS lowest, max(reading) AS highest
FROM readings
GROUP BY metric, score
