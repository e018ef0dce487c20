-- Lowest cash account of each payment document's DZ bank lines (newest pull per bank line).
WITH b AS (
  SELECT NULLIF(TRIM(HKONT), '') AS gl_account, NULLIF(TRIM(BELNR), '') AS doc_id,
    TRY_CAST(NULLIF(TRIM(GJAHR), '') AS INTEGER) AS fiscal_year,
    NULLIF(TRIM(BLART), '') AS doc_type
  FROM bank_lines WHERE TRIM(MANDT) = '310'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY NULLIF(TRIM(BUKRS), ''), NULLIF(TRIM(HKONT), ''),
      TRY_CAST(NULLIF(TRIM(GJAHR), '') AS INTEGER), NULLIF(TRIM(BELNR), ''),
      TRY_CAST(NULLIF(TRIM(BUZEI), '') AS INTEGER) ORDER BY EXTRACTED_AT DESC) = 1
)
SELECT doc_id, fiscal_year, MIN(gl_account) AS gl_account
FROM b WHERE doc_type = 'DZ' GROUP BY doc_id, fiscal_year
