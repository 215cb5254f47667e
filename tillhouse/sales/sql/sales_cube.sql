SELECT ['year_month_country', 'year_month', 'year_country', 'year',
        'month_country', 'month', 'country', 'all'][grouping(year, month, country) + 1] AS grain,
       year, month, country, sum(total_amount)::DOUBLE AS net_sales,
       count(DISTINCT invoice) AS total_invoice, sum(quantity)::BIGINT AS total_quantity
FROM ${sales/valued_lines}
GROUP BY CUBE (year, month, country)
HAVING count(*) > 0
