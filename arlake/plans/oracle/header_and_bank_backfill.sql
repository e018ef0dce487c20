-- Rows and net amounts of each posting year in the newest raw rows and in the cleansed tables.
WITH source AS (
  SELECT 'doc_headers' AS "table", BUDAT, CAST(NULL AS DECIMAL(15,2)) AS net FROM doc_headers WHERE TRIM(MANDT) = '310'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY TRIM(BUKRS), TRIM(GJAHR), TRIM(BELNR) ORDER BY EXTRACTED_AT DESC) = 1
  UNION ALL
  SELECT 'bank_lines', BUDAT, CASE WHEN TRIM(SHKZG) = 'S' THEN COALESCE(DMBTR, 0) ELSE -COALESCE(DMBTR, 0) END
  FROM bank_lines WHERE TRIM(MANDT) = '310'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY TRIM(BUKRS), TRIM(HKONT), TRIM(GJAHR), TRIM(BELNR), TRIM(BUZEI) ORDER BY EXTRACTED_AT DESC) = 1
),
stored AS (
  SELECT 'doc_headers' AS "table", YEAR(posting_date) AS y, CAST(NULL AS DECIMAL(15,2)) AS net FROM headers
  UNION ALL SELECT 'bank_lines', YEAR(posting_date), CASE WHEN side = 'S' THEN amount ELSE -amount END FROM bank
),
l AS (SELECT "table", TRY_CAST(SUBSTRING(TRIM(BUDAT), 1, 4) AS INTEGER) AS y, COUNT(*) AS n, SUM(net) AS net FROM source GROUP BY 1, 2),
r AS (SELECT "table", y, COUNT(*) AS n, SUM(net) AS net FROM stored GROUP BY 1, 2),
years AS (
  SELECT COALESCE(l."table", r."table") AS "table", CAST(COALESCE(l.y, r.y) AS INTEGER) AS posting_year,
    COALESCE(l.n, 0) AS source_rows, COALESCE(r.n, 0) AS stored_rows, l.net AS source, r.net AS stored
  FROM l FULL JOIN r ON r."table" = l."table" AND r.y = l.y
)
SELECT "table", posting_year, source_rows,
  CAST(CASE WHEN "table" = 'bank_lines' THEN COALESCE(source, 0) END AS DECIMAL(19,2)) AS source_net, stored_rows,
  CAST(CASE WHEN "table" = 'bank_lines' THEN COALESCE(stored, 0) END AS DECIMAL(19,2)) AS stored_net,
  CASE WHEN source_rows = stored_rows AND COALESCE(source, 0) = COALESCE(stored, 0) THEN 'OK' ELSE 'MISMATCH' END AS verdict
FROM years WHERE posting_year BETWEEN 2022 AND 2026
