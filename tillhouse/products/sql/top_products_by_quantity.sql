SELECT row_number() OVER (ORDER BY quantity_rank, stock_code, description)::INTEGER AS place,
       stock_code, description, total_quantity_sold, total_revenue, total_invoices
FROM ${products/top_products}
QUALIFY place <= 10
