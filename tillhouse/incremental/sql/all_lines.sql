-- The first load, whose lines have no id, and one line per id of the feed.
SELECT NULL::BIGINT AS line_id, * FROM main.invoice_lines
UNION ALL
SELECT DISTINCT * EXCLUDE (sent_at) FROM invoice_feed
