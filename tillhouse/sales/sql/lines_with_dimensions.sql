-- Every line with the attributes of its product, customer, country and day, but not their keys.
SELECT invoice, quantity, (quantity * price::DECIMAL(28, 4))::DECIMAL(28, 4) AS total_amount,
       stock_code, description, is_product_code, customer_id, segment, country,
       invoice_date::DATE AS sales_day, year(invoice_date)::INTEGER AS year,
       month(invoice_date)::INTEGER AS month
FROM ${products/cleaned_lines}
LEFT JOIN ${customers/customer_rfm} USING (customer_id)
