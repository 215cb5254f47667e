SELECT (SELECT count(*) FROM invoice_lines) AS source_rows,
       count(*) AS kept_rows,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice) + least(count(*) FILTER (invoice IS NULL), 1) AS invoices,
       count(*) FILTER (is_cancelled) AS cancelled_lines,
       count(*) FILTER (invoice IS NULL) AS unflagged_lines,
       count(*) FILTER (NOT is_cancelled) AS normal_lines
FROM ${customers/purchases}
