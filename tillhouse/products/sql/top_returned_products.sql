SELECT row_no::INTEGER AS place, stock_code, description, sold_quantity, cancelled_quantity,
       total_quantity_related, cancellation_rate
FROM ${products/cancellation_rate_export}
WHERE row_no <= 10
