WITH lists AS (
    SELECT *, unnest(['net_sales', 'total_invoice', 'total_quantity']) AS ranked_by,
           unnest([net_sales, total_invoice, total_quantity]) AS measure
    FROM ${sales/country_sales}
)
SELECT ranked_by,
       row_number() OVER (
           PARTITION BY ranked_by ORDER BY measure DESC NULLS LAST, country NULLS FIRST
       )::INTEGER AS place,
       country, net_sales, total_invoice, total_quantity
FROM lists
QUALIFY place <= 10
