SELECT row_number() OVER (
           ORDER BY cancellation_rate DESC, cancelled_quantity DESC, total_quantity_related DESC,
                    stock_code, description
       ) AS row_no, *
FROM ${products/product_cancellation_rate}
WHERE sold_quantity >= 1 AND total_quantity_related >= 20
