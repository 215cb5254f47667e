WITH segments AS (
    SELECT segment, count(*) AS customers, sum(count(*)) OVER () AS everyone
    FROM ${customers/customer_rfm}
    GROUP BY segment
)
SELECT row_number() OVER (ORDER BY customers DESC, segment)::INTEGER AS place, segment, customers,
       ((2000 * customers + everyone) // (2 * everyone)) / 10 AS share_percent
FROM segments
