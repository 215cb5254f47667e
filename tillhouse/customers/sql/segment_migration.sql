WITH seen AS (
    SELECT *, 'then' AS snapshot FROM ${customers/purchases} WHERE invoice_date < '2023-09-01'
    UNION ALL
    SELECT *, 'now' FROM ${customers/purchases}
), segments AS ${customers/snapshot_segments}
SELECT coalesce(earlier.segment, 'Not Scored') AS from_segment, later.segment AS to_segment,
       count(*) AS customers
FROM segments AS later
LEFT JOIN segments AS earlier ON earlier.customer_id = later.customer_id AND earlier.snapshot = 'then'
WHERE later.snapshot = 'now'
GROUP BY ALL
