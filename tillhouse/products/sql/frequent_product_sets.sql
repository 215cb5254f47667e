WITH RECURSIVE contents AS (
    SELECT DISTINCT invoice, stock_code FROM ${products/sale_lines}
), common AS (
    SELECT *, (SELECT count(DISTINCT invoice) FROM contents) AS baskets,
           count(*) OVER (PARTITION BY stock_code) AS invoices
    FROM contents
    QUALIFY invoices >= 10 AND 500 * invoices >= baskets
), occurrences(stock_codes, invoice, invoices, baskets) AS (
    SELECT [stock_code], invoice, invoices, baskets FROM common
    UNION ALL
    SELECT list_append(stock_codes, stock_code), common.invoice,
           count(*) OVER (PARTITION BY stock_codes, stock_code) AS together, common.baskets
    FROM occurrences
    JOIN common ON common.invoice = occurrences.invoice AND stock_code > stock_codes[-1]
    QUALIFY together >= 10 AND 500 * together >= common.baskets
)
SELECT DISTINCT stock_codes, len(stock_codes)::INTEGER AS set_size, invoices,
       invoices / baskets AS support
FROM occurrences
WHERE len(stock_codes) > 1
