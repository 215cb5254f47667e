WITH months AS (
    SELECT year, month, year * 12 + month AS number, coalesce(sum(total_amount), 0) AS sales
    FROM ${sales/valued_lines}
    WHERE invoice_date IS NOT NULL
    GROUP BY year, month
)
SELECT this.year, this.month, this.sales::DOUBLE AS net_sales,
       (this.sales - month_ago.sales)::DOUBLE / nullif(abs(month_ago.sales), 0) AS month_growth,
       (this.sales - year_ago.sales)::DOUBLE / nullif(abs(year_ago.sales), 0) AS year_growth,
       (sum(this.sales) OVER (PARTITION BY this.year ORDER BY this.month))::DOUBLE AS year_to_date
FROM months AS this
LEFT JOIN months AS month_ago ON month_ago.number = this.number - 1
LEFT JOIN months AS year_ago ON year_ago.number = this.number - 12
