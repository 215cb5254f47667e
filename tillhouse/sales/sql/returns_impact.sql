WITH months AS (
    SELECT year, month,
           coalesce(sum(total_amount) FILTER (NOT is_cancelled), 0) AS gross,
           coalesce(sum(total_amount) FILTER (is_cancelled), 0) AS cancelled
    FROM ${sales/valued_lines}
    GROUP BY year, month
)
SELECT year, month, gross::DOUBLE AS gross_sales, cancelled::DOUBLE AS cancelled_amount,
       (gross + cancelled)::DOUBLE AS net_sales,
       CASE WHEN gross > 0 THEN (-cancelled)::DOUBLE / gross::DOUBLE END AS cancelled_share
FROM months
