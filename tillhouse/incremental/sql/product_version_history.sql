WITH invoice_lines AS ${incremental/all_lines}, votes AS (
    SELECT stock_code, date_trunc('month', invoice_date)::DATE AS valid_from, price, written_name,
           count(*) OVER (PARTITION BY stock_code, valid_from, price) AS for_price,
           count(written_name) OVER (PARTITION BY stock_code, valid_from, written_name) AS for_name
    FROM ${products/sale_lines}
    WHERE price > 0 AND invoice_date IS NOT NULL
), months AS (
    SELECT stock_code, valid_from, first(price ORDER BY for_price DESC, price) AS price,
           coalesce(first(written_name ORDER BY for_name DESC, written_name), 'Unknown Product')
               AS description
    FROM votes
    GROUP BY stock_code, valid_from
), changes AS (
    FROM months
    QUALIFY (price, description) IS DISTINCT FROM
        lag((price, description)) OVER (PARTITION BY stock_code ORDER BY valid_from)
)
SELECT stock_code, (row_number() OVER in_time)::INTEGER AS version, price, description, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY stock_code ORDER BY valid_from)
