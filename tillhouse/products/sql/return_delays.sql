SELECT days_to_return // 7 AS weeks_to_return, count(*) AS return_count,
       sum(returned_quantity)::BIGINT AS returned_quantity
FROM ${products/returns_matched_to_sales}
GROUP BY weeks_to_return
