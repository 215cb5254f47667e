SELECT * FROM ${sales/monthly_country_sales}
WHERE year = 2023 AND month IN (10, 11, 12) AND country IN ('Avelmark', 'Brenvolt', 'Ilvaréne')
