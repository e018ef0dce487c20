-- Resolved invoice group per settled-deposit group.
WITH deposits AS (
  SELECT * FROM (WITH cleared AS (
    SELECT * FROM (WITH t AS (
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
                               ORDER BY EXTRACTED_AT DESC, raw_kunnr) = 1)
  ), d AS (
    SELECT * FROM cleared
    WHERE doc_type = 'DZ' AND (text = 'Depósito identificado auto' OR starts_with(text, 'REFB'))
      AND side IS NOT NULL AND side <> 'S' AND amount > 0
  )
  SELECT company, customer_id, fiscal_year, doc_id, line_no, doc_date, posting_date,
         clearing_date, clearing_doc, clearing_year, amount
  FROM d
  WHERE NOT COALESCE(clearing_doc = doc_id AND EXISTS (
    SELECT 1 FROM cleared x
    WHERE x.doc_type = 'DZ' AND x.side = 'S' AND x.company = d.company
      AND x.customer_id = d.customer_id AND x.fiscal_year = d.fiscal_year
      AND x.doc_id = d.doc_id AND x.line_no <> d.line_no AND x.amount = d.amount), FALSE))
),
sinv AS (
  SELECT * FROM cleared WHERE doc_type IN ('F1', 'F2', 'F3', 'F4', 'F5', 'F6')
),
resolved AS (
  SELECT g.clearing_doc, g.clearing_year,
    CASE WHEN own.x THEN g.clearing_doc WHEN onw.x THEN o.onward_doc ELSE g.clearing_doc END AS resolved_doc,
    CASE WHEN own.x THEN g.clearing_year WHEN onw.x THEN o.onward_year ELSE g.clearing_year END AS resolved_year,
    CASE WHEN own.x THEN 'DIRECT' WHEN onw.x THEN 'ONWARD' ELSE 'NONE' END AS how
  FROM (SELECT DISTINCT clearing_doc, clearing_year FROM deposits) g
  LEFT JOIN (SELECT DISTINCT clearing_doc, clearing_year, TRUE AS x FROM sinv) own
    ON own.clearing_doc = g.clearing_doc AND own.clearing_year = g.clearing_year
  LEFT JOIN (SELECT doc_id, MIN(clearing_doc) AS onward_doc, MIN(clearing_year) AS onward_year
             FROM (SELECT DISTINCT doc_id, clearing_doc, clearing_year FROM cleared
                   WHERE side = 'H' AND clearing_doc <> doc_id)
             GROUP BY doc_id HAVING COUNT(DISTINCT clearing_doc) = 1) o ON o.doc_id = g.clearing_doc
  LEFT JOIN (SELECT DISTINCT clearing_doc, clearing_year, TRUE AS x FROM sinv) onw
    ON onw.clearing_doc = o.onward_doc AND onw.clearing_year = o.onward_year
)
SELECT * FROM resolved
