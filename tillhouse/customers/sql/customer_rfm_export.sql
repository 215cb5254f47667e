SELECT * FROM ${customers/customer_rfm}
