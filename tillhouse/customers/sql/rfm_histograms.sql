WITH readings AS (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS metric,
           unnest([recency * 100, frequency * 100, round(monetary * 100)::HUGEINT]) AS cents
    FROM ${customers/customer_totals}
), spans AS (
    SELECT metric,
           CASE WHEN min(cents) = max(cents) THEN min(cents) - 50 ELSE min(cents) END AS low,
           CASE WHEN min(cents) = max(cents) THEN 100 ELSE max(cents) - min(cents) END AS width
    FROM readings
    WHERE cents IS NOT NULL
    GROUP BY metric
), bins AS (
    SELECT *, unnest(range(30))::INTEGER AS bin FROM spans
)
SELECT bins.metric, bin, (30 * low + bin * width) / 3000 AS lower_edge,
       (30 * low + (bin + 1) * width) / 3000 AS upper_edge, count(cents) AS customers
FROM bins
LEFT JOIN readings
    ON readings.metric = bins.metric
    AND 30 * (cents - low) >= bin * width
    AND (30 * (cents - low) < (bin + 1) * width OR bin = 29)
GROUP BY ALL
