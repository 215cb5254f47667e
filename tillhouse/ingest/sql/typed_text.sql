-- Text lines with the Bronze types; unreadable and out-of-range values are null.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(quantity, ' *[+-]?(\d+\.?\d*|\.\d+) *')
         THEN try_cast(regexp_replace(quantity, '^ *([+-]?)(\d*).*', '\10\2') AS INTEGER)
    END AS quantity,
    CASE WHEN regexp_full_match(invoice_date, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)? *')
         THEN try_cast(trim(invoice_date, ' ') AS TIMESTAMP)
    END AS invoice_date,
    CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+) *')
         THEN try_cast(trim(price, ' ') AS DECIMAL(18, 4))
    END AS price,
    CASE WHEN regexp_full_match(customer_id, ' *[+-]?(\d+\.?\d*|\.\d+) *')
         THEN try_cast(regexp_replace(customer_id, '^ *([+-]?)(\d*).*', '\10\2') AS BIGINT)
    END AS customer_id
)
FROM invoice_text
