-- Goods sold: a positive quantity on a known, uncancelled invoice.
SELECT * FROM ${products/cleaned_lines}
WHERE is_product_code AND NOT is_cancelled AND quantity > 0
