WITH lists AS (
    SELECT *, unnest(['frequency', 'recency']) AS ranked_by, unnest([frequency, recency]) AS reading
    FROM ${customers/customer_totals}
)
SELECT ranked_by,
       row_number() OVER (
           PARTITION BY ranked_by ORDER BY reading DESC NULLS LAST, customer_id
       )::INTEGER AS place,
       customer_id, recency, frequency, monetary
FROM lists
QUALIFY place <= 10
