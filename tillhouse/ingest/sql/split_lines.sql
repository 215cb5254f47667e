-- Every physical line, decoded from Latin-1 and split into fields; empty fields are null.
WITH decoded AS (
    SELECT file_name, line_no,
           coalesce(array_to_string(list_transform(
               regexp_extract_all(hex(line_bytes), '..'), lambda pair: chr(('0x' || pair)::INTEGER)
           ), ''), '') AS text
    FROM invoice_csv
)
SELECT *,
       line_no <> 1 AND regexp_matches(text, '[^\x00-\x20]') AS is_record,
       list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
           lambda field: nullif(CASE
               WHEN field LIKE '"%' THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
               ELSE field
           END, '')
       ) AS fields
FROM decoded
