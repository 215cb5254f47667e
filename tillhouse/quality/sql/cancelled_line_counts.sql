SELECT is_cancelled, count(*) AS line_count FROM ${customers/purchases} GROUP BY is_cancelled
