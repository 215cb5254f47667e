WITH leader AS (
    SELECT * FROM ${sales/country_sales}
    ORDER BY net_sales DESC NULLS LAST, country NULLS FIRST
    LIMIT 1
)
SELECT sum(total_amount)::DOUBLE AS net_sales, count(DISTINCT invoice) AS total_invoice,
       sum(quantity)::BIGINT AS total_quantity,
       (SELECT leader.country FROM leader) AS top_country,
       (SELECT leader.net_sales FROM leader) AS top_country_sales
FROM ${sales/valued_lines}
