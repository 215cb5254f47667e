-- The positive purchases of known customers, valued in cents.
SELECT *, invoice LIKE 'C%' AS is_cancelled,
       round(quantity * price::DECIMAL(28, 4), 2)::DECIMAL(28, 2) AS total_amount
FROM invoice_lines
WHERE customer_id IS NOT NULL AND description IS NOT NULL AND quantity > 0 AND price > 0
