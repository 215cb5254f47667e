WITH spent AS (
    SELECT customer_id, sum(total_amount) AS spent FROM ${customers/purchases} GROUP BY customer_id
), returned AS (
    SELECT customer_id, sum(round(-(quantity * price::DECIMAL(28, 4)), 2)) AS returned,
           count(DISTINCT invoice) AS invoices
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND quantity < 0 AND price > 0 AND invoice LIKE 'C%'
    GROUP BY customer_id
), cents AS (
    SELECT customer_id, (coalesce(spent, 0) * 100)::HUGEINT AS spent,
           (coalesce(returned, 0) * 100)::HUGEINT AS returned, coalesce(invoices, 0) AS invoices
    FROM spent
    FULL JOIN returned USING (customer_id)
)
SELECT customer_id, spent / 100 AS monetary, returned / 100 AS returned_amount,
       (spent - returned) / 100 AS net_spend, invoices AS return_invoices,
       coalesce((20000 * returned + spent + returned) // nullif(2 * (spent + returned), 0), 0) / 10000
           AS return_rate
FROM cents
