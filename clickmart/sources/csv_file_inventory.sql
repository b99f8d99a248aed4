WITH r AS (
WITH f AS (
    SELECT file_name, line_no, line,
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^,"]*))+')
                THEN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) END AS fields
    FROM csv_batches
), t AS (
    SELECT file_name, line_no, line, fields,
           CASE WHEN fields[1] LIKE '"%' THEN replace(fields[1][2:-2], '""', '"') WHEN fields[1] = '' THEN NULL ELSE fields[1] END AS f1,
           CASE WHEN fields[11] LIKE '"%' THEN replace(fields[11][2:-2], '""', '"') WHEN fields[11] = '' THEN NULL ELSE fields[11] END AS f11
    FROM f
)
SELECT file_name, line_no, line,
       COALESCE(len(fields) = 11, FALSE)
       AND regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL
       AND (f11 IS NULL OR (regexp_full_match(f11, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                            AND TRY_CAST(f11 AS TIMESTAMP) IS NOT NULL)) AS valid
FROM t
)
SELECT file_name, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(*) FILTER (WHERE valid) AS BIGINT) AS loaded,
       CAST(COUNT(*) FILTER (WHERE NOT COALESCE(valid, FALSE)) AS BIGINT) AS rejected
FROM r GROUP BY file_name
