-- The segments in each snapshot of a relation called seen, which holds each snapshot's purchases.
WITH metrics AS (
    SELECT snapshot, customer_id,
           date_diff('day', max(invoice_date)::DATE,
                     (max(max(invoice_date)) OVER (PARTITION BY snapshot))::DATE) AS recency,
           count(DISTINCT invoice) AS frequency, sum(total_amount) AS monetary
    FROM seen
    GROUP BY snapshot, customer_id
)
SELECT snapshot, customer_id, monetary, segment FROM ${customers/scored_metrics}
