SELECT row_number() OVER (ORDER BY revenue_rank, quantity_rank, stock_code, description) AS row_no, *
FROM ${products/top_products}
WHERE revenue_rank <= 1000
