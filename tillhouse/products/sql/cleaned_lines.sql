-- Every line under the product rules, with all of its other columns.
SELECT * REPLACE (
           upper(trim(stock_code, ' ')) AS stock_code,
           coalesce(nullif(trim(description, ' '), ''), 'Unknown Product') AS description
       ),
       nullif(trim(description, ' '), '') AS written_name,
       left(invoice, 1) IN ('C', 'c') AS is_cancelled,
       round(quantity * price::DECIMAL(28, 4), 2)::DECIMAL(28, 2) AS total_amount,
       coalesce(upper(trim(stock_code, ' ')), '') NOT IN ('', 'POST', 'M', 'BANK CHARGES', 'DOT', 'C2')
           AS is_product_code
FROM invoice_lines
