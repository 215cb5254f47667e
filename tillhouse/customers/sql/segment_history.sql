WITH purchases AS (
    SELECT *, date_trunc('month', invoice_date) AS month_start FROM ${customers/purchases}
), seen AS (
    SELECT *
    FROM purchases
    JOIN (SELECT DISTINCT month_start AS snapshot FROM purchases) ON month_start <= snapshot
)
SELECT year(snapshot)::INTEGER AS year, month(snapshot)::INTEGER AS month, segment,
       count(*) AS customers, sum(monetary)::DOUBLE AS total_monetary
FROM ${customers/snapshot_segments}
GROUP BY ALL
