-- Current version of each cleared ledger line: the newest pull per line key.
WITH t AS (
  SELECT
    NULLIF(TRIM(BUKRS), '') AS company,
    NULLIF(CASE WHEN LTRIM(TRIM(KUNNR), '0') = '' AND TRIM(KUNNR) <> '' THEN '0'
                ELSE LTRIM(TRIM(KUNNR), '0') END, '') AS customer_id,
    TRY_CAST(NULLIF(TRIM(GJAHR), '') AS INTEGER) AS fiscal_year,
    NULLIF(TRIM(BELNR), '') AS doc_id,
    TRY_CAST(NULLIF(TRIM(BUZEI), '') AS INTEGER) AS line_no,
    CASE WHEN regexp_full_match(TRIM(BLDAT), '[0-9]{8}')
         THEN TRY_STRPTIME(TRIM(BLDAT), '%Y%m%d')::DATE END AS doc_date,
    CASE WHEN regexp_full_match(TRIM(BUDAT), '[0-9]{8}')
         THEN TRY_STRPTIME(TRIM(BUDAT), '%Y%m%d')::DATE END AS posting_date,
    CASE WHEN regexp_full_match(TRIM(CPUDT), '[0-9]{8}')
         THEN TRY_STRPTIME(TRIM(CPUDT), '%Y%m%d')::DATE END AS entry_date,
    CASE WHEN regexp_full_match(TRIM(AUGDT), '[0-9]{8}') THEN TRY_STRPTIME(TRIM(AUGDT), '%Y%m%d')::DATE END AS clearing_date,
    NULLIF(TRIM(AUGBL), '') AS clearing_doc,
    TRY_CAST(NULLIF(TRIM(AUGGJ), '') AS INTEGER) AS clearing_year,
    NULLIF(TRIM(BLART), '') AS doc_type, NULLIF(TRIM(BSCHL), '') AS posting_key,
    NULLIF(TRIM(SHKZG), '') AS side,
    CAST(COALESCE(DMBTR, 0) AS DECIMAL(15,2)) AS amount,
    NULLIF(TRIM(SGTXT), '') AS text,
    CAST(CASE WHEN regexp_full_match(TRIM(ZFBDT), '[0-9]{8}')
              THEN TRY_STRPTIME(TRIM(ZFBDT), '%Y%m%d')::DATE END
         + TO_DAYS(COALESCE(CAST(ZBD1T AS INTEGER), 0)) AS DATE) AS due_date,
    COALESCE(CAST(ZBD1T AS INTEGER), 0) AS term_days,
    NULLIF(TRIM(REBZG), '') AS ref_doc,
    TRY_CAST(NULLIF(TRIM(REBZJ), '') AS INTEGER) AS ref_year,
    TRY_CAST(NULLIF(TRIM(REBZZ), '') AS INTEGER) AS ref_line,
    NULLIF(TRIM(MANST), '') AS dunning_level,
    EXTRACTED_AT, KUNNR AS raw_kunnr
  FROM cleared_lines
  WHERE TRIM(MANDT) = '310'
)
SELECT * EXCLUDE (EXTRACTED_AT, raw_kunnr) FROM t
QUALIFY ROW_NUMBER() OVER (PARTITION BY company, customer_id, fiscal_year, doc_id, line_no
                           ORDER BY EXTRACTED_AT DESC, raw_kunnr) = 1
