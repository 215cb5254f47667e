SELECT customer_id, recency, frequency, monetary, rfm_score, segment
FROM ${customers/customer_rfm}
WHERE segment IN ('At Risk', 'Big Spenders')
