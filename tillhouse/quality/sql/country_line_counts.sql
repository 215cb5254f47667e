SELECT country, count(*) AS line_count FROM ${customers/purchases} GROUP BY country
