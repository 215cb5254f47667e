WITH readings AS (
    SELECT unnest(['quantity', 'price', 'total_amount']) AS measure,
           unnest([quantity::DOUBLE, price::DOUBLE, total_amount::DOUBLE]) AS reading
    FROM ${customers/purchases}
)
SELECT measure, count(reading) AS value_count, favg(reading) AS mean,
       stddev_samp(reading) AS stddev, min(reading) AS minimum, max(reading) AS maximum
FROM (VALUES ('quantity'), ('price'), ('total_amount')) AS measures(measure)
LEFT JOIN readings USING (measure)
GROUP BY measure
