WITH files AS (
    SELECT file_name,
           bool_or(line_no = 1 AND text =
               'Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country'
           ) AS header_ok,
           coalesce(max(len(fields)) FILTER (line_no = 1 AND text <> ''), 0)::INTEGER AS column_count,
           count(*) FILTER (is_record) AS record_count,
           count(*) FILTER (is_record AND len(fields) <> 8) AS malformed_count,
           min(line_no) FILTER (is_record AND len(fields) <> 8) AS first_malformed_line
    FROM ${ingest/split_lines}
    GROUP BY file_name
)
SELECT *, header_ok AND malformed_count = 0 AS is_valid FROM files
