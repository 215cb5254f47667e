SELECT row_number() OVER (ORDER BY count(*) DESC, country NULLS FIRST)::INTEGER AS place,
       country, count(*) AS line_count
FROM ${customers/purchases}
GROUP BY country
QUALIFY place <= 10
