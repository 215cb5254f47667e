WITH judged AS (
    SELECT 'product' AS subject,
           CASE WHEN NOT is_product_code THEN 'fee_code'
                WHEN invoice IS NULL THEN 'no_invoice'
                WHEN is_cancelled THEN 'cancelled'
                WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity'
                ELSE 'kept'
           END AS reason,
           quantity * price::DECIMAL(28, 4) AS amount
    FROM ${products/cleaned_lines}
    UNION ALL
    SELECT 'customer',
           CASE WHEN customer_id IS NULL THEN 'no_customer'
                WHEN description IS NULL THEN 'no_description'
                WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity'
                WHEN price IS NULL OR price <= 0 THEN 'price'
                ELSE 'kept'
           END,
           quantity * price::DECIMAL(28, 4)
    FROM invoice_lines
)
SELECT subject, reason, count(*) AS line_count, coalesce(sum(amount), 0)::DOUBLE AS amount,
       coalesce(sum(round(amount, 2)), 0)::DOUBLE AS rounded_amount
FROM judged
GROUP BY subject, reason
