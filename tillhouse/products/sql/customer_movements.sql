-- The dated sale and return lines of known customers.
SELECT * FROM ${products/cleaned_lines}
WHERE is_product_code AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
  AND invoice IS NOT NULL AND (is_cancelled OR quantity > 0)
