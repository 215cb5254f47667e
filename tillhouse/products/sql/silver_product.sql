SELECT invoice, stock_code, description, quantity, price, is_cancelled, total_amount, is_product_code
FROM ${products/cleaned_lines}
