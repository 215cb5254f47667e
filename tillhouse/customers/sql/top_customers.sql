SELECT row_number() OVER (ORDER BY monetary DESC, customer_id)::INTEGER AS place,
       customer_id, recency, frequency, monetary, rfm_score, segment
FROM ${customers/customer_rfm}
QUALIFY place <= 20
