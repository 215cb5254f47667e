SELECT customer_id, rfm_score, segment FROM ${customers/customer_rfm}
