SELECT customer_id, frequency, monetary, segment FROM ${customers/customer_rfm}
