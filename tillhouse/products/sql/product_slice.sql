SELECT * FROM ${products/top_products}
WHERE stock_code IN ('610000A', '610011') OR contains(description, 'LANTERN')
