-- The last purchase, recency, frequency and monetary value of every customer with a purchase.
SELECT customer_id, max(invoice_date) AS last_purchase,
       date_diff('day', max(invoice_date)::DATE, (max(max(invoice_date)) OVER ())::DATE)::INTEGER
           AS recency,
       count(DISTINCT invoice) AS frequency, sum(total_amount)::DOUBLE AS monetary
FROM ${customers/purchases}
GROUP BY customer_id
