SELECT customer_id, recency, frequency, monetary FROM ${customers/customer_totals}
