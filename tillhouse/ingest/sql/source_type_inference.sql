WITH positions AS (
    SELECT *, unnest(range(1, 9)) AS column_no FROM ${ingest/split_lines}
), cells AS (
    SELECT file_name, column_no::INTEGER AS column_no,
           CASE WHEN is_record AND len(fields) = 8 THEN fields[column_no] END AS cell
    FROM positions
), fits AS (
    SELECT file_name, column_no, count(cell) AS value_count,
           count(try_cast(cell AS INTEGER)) FILTER (regexp_full_match(cell, '[+-]?\d+')) AS ints,
           count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?\d+')) AS bigints,
           count(*) FILTER (regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) AS doubles,
           count(try_cast(cell AS TIMESTAMP)) FILTER (
               regexp_full_match(cell, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?')
           ) AS timestamps
    FROM cells
    GROUP BY ALL
)
SELECT file_name, column_no, value_count,
       CASE value_count WHEN 0 THEN 'string' WHEN ints THEN 'int' WHEN bigints THEN 'bigint'
                        WHEN doubles THEN 'double' WHEN timestamps THEN 'timestamp' ELSE 'string'
       END AS inferred_type
FROM fits
