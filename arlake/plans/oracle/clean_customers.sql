-- One typed row per customer of the production client not flagged for deletion.
WITH c AS (
  SELECT
    NULLIF(CASE WHEN LTRIM(TRIM(KUNNR), '0') = '' AND TRIM(KUNNR) <> '' THEN '0'
                ELSE LTRIM(TRIM(KUNNR), '0') END, '') AS customer_id,
    NULLIF(TRIM(STCD1), '') AS tax_id, NULLIF(TRIM(NAME1), '') AS name,
    NULLIF(TRIM(NAME2), '') AS name2, NULLIF(TRIM(LAND1), '') AS country,
    NULLIF(TRIM(REGIO), '') AS region, NULLIF(TRIM(ORT01), '') AS city,
    NULLIF(TRIM(PSTLZ), '') AS postal_code, NULLIF(TRIM(STRAS), '') AS street,
    NULLIF(TRIM(AUFSD), '') AS order_block, NULLIF(TRIM(KTOKD), '') AS account_group,
    CASE WHEN regexp_full_match(TRIM(ERDAT), '[0-9]{8}')
         THEN TRY_STRPTIME(TRIM(ERDAT), '%Y%m%d')::DATE END AS created,
    COALESCE(TRIM(SPERR) = 'X', FALSE) AS is_blocked,
    COALESCE(TRIM(XCPDK) = 'X', FALSE) AS is_one_time,
    COALESCE(TRIM(STKZN) = 'X', FALSE) AS is_natural_person,
    COALESCE(TRIM(STKZU) = 'X', FALSE) AS is_vat_liable,
    KUNNR AS raw_kunnr
  FROM customer_master
  WHERE TRIM(MANDT) = '310' AND TRIM(LOEVM) <> 'X'
)
SELECT * EXCLUDE (raw_kunnr) FROM c
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY raw_kunnr) = 1
