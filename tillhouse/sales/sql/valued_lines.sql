-- Every line with its calendar keys, its sales cancellation flag and its exact amount.
SELECT *, year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month,
       coalesce(invoice LIKE 'C%', false) AS is_cancelled,
       (quantity * price::DECIMAL(28, 4))::DECIMAL(28, 4) AS total_amount
FROM invoice_lines
