SELECT country,
       first_value(country) OVER (
           PARTITION BY lower(regexp_replace(country, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
           ORDER BY count(*) DESC, country
       ) AS usual_spelling,
       count(*) AS line_count, coalesce(sum(total_amount), 0)::DOUBLE AS net_sales
FROM ${sales/valued_lines}
GROUP BY country
QUALIFY country <> usual_spelling
