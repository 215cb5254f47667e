SELECT invoice, quantity, price, invoice_date, country, is_cancelled, total_amount
FROM ${sales/valued_lines}
