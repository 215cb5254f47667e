WITH holdings AS (
    SELECT customer_id, stock_code,
           sum(if(is_cancelled, 0, quantity))::BIGINT AS sold_quantity,
           sum(if(is_cancelled, abs(quantity::BIGINT), 0))::BIGINT AS returned_quantity,
           list_reduce(
               list(if(is_cancelled, -abs(quantity::BIGINT), quantity)
                    ORDER BY invoice_date, is_cancelled),
               lambda held, change: greatest(held + change, 0), 0::BIGINT
           ) AS kept_quantity
    FROM ${products/customer_movements}
    WHERE quantity IS NOT NULL
    GROUP BY customer_id, stock_code
    HAVING bool_or(is_cancelled)
)
SELECT customer_id, stock_code, sold_quantity, returned_quantity,
       kept_quantity - sold_quantity + returned_quantity AS excess_quantity, kept_quantity
FROM holdings
