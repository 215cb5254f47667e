WITH records AS (
    SELECT 'monthly_sales' AS dataset, *,
           row_number() OVER (ORDER BY year NULLS FIRST, month) AS row_no
    FROM ${sales/monthly_sales}
    UNION ALL BY NAME
    SELECT 'country_sales' AS dataset, *,
           row_number() OVER (ORDER BY net_sales DESC NULLS LAST, country NULLS FIRST) AS row_no
    FROM ${sales/country_sales}
    UNION ALL BY NAME
    SELECT 'monthly_country_sales' AS dataset, *,
           row_number() OVER (ORDER BY year NULLS FIRST, month, country NULLS FIRST) AS row_no
    FROM ${sales/monthly_country_sales}
)
SELECT dataset, row_no, year, month, nullif(country, '') AS country,
       net_sales, total_invoice, total_quantity
FROM records
