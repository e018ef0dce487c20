-- Payment-document headers with the reversal link, newest pull per document.
WITH h AS (
  SELECT NULLIF(TRIM(BUKRS), '') AS company,
    TRY_CAST(NULLIF(TRIM(GJAHR), '') AS INTEGER) AS fiscal_year,
    NULLIF(TRIM(BELNR), '') AS doc_id, NULLIF(TRIM(BLART), '') AS doc_type,
    CASE WHEN regexp_full_match(TRIM(BLDAT), '[0-9]{8}')
         THEN TRY_STRPTIME(TRIM(BLDAT), '%Y%m%d')::DATE END AS doc_date,
    CASE WHEN regexp_full_match(TRIM(BUDAT), '[0-9]{8}')
         THEN TRY_STRPTIME(TRIM(BUDAT), '%Y%m%d')::DATE END AS posting_date,
    CASE WHEN regexp_full_match(TRIM(CPUDT), '[0-9]{8}')
         THEN TRY_STRPTIME(TRIM(CPUDT), '%Y%m%d')::DATE END AS entry_date,
    NULLIF(TRIM(USNAM), '') AS "user", NULLIF(TRIM(TCODE), '') AS tcode,
    NULLIF(TRIM(XBLNR), '') AS reference, NULLIF(TRIM(BKTXT), '') AS header_text,
    NULLIF(TRIM(STBLG), '') AS reversal_doc,
    TRY_CAST(NULLIF(TRIM(STJAH), '') AS INTEGER) AS reversal_year,
    NULLIF(TRIM(STGRD), '') AS reversal_reason,
    NULLIF(TRIM(XREVERSAL), '') AS reversal_indicator, EXTRACTED_AT
  FROM doc_headers WHERE TRIM(MANDT) = '310'
)
SELECT * EXCLUDE (EXTRACTED_AT) FROM h
QUALIFY ROW_NUMBER() OVER (PARTITION BY company, fiscal_year, doc_id
                           ORDER BY EXTRACTED_AT DESC) = 1
