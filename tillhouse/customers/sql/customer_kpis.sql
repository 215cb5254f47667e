SELECT count(*) AS customers, count(*) FILTER (segment = 'Champions') AS vip_customers,
       favg(monetary) AS mean_spend
FROM ${customers/customer_rfm}
