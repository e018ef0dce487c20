-- Company-code data of customers not flagged for deletion.
WITH c AS (
  SELECT NULLIF(TRIM(BUKRS), '') AS company,
    NULLIF(CASE WHEN LTRIM(TRIM(KUNNR), '0') = '' AND TRIM(KUNNR) <> '' THEN '0'
                ELSE LTRIM(TRIM(KUNNR), '0') END, '') AS customer_id,
    NULLIF(TRIM(AKONT), '') AS recon_account, NULLIF(TRIM(ZTERM), '') AS payment_terms,
    NULLIF(TRIM(ZWELS), '') AS payment_methods, NULLIF(TRIM(HBKID), '') AS house_bank,
    NULLIF(TRIM(SPERR), '') AS posting_block,
    CASE WHEN regexp_full_match(TRIM(ERDAT), '[0-9]{8}')
         THEN TRY_STRPTIME(TRIM(ERDAT), '%Y%m%d')::DATE END AS created,
    KUNNR AS raw_kunnr
  FROM company_codes
  WHERE TRIM(MANDT) = '310' AND TRIM(LOEVM) <> 'X'
)
SELECT * EXCLUDE (raw_kunnr) FROM c
QUALIFY ROW_NUMBER() OVER (PARTITION BY company, customer_id ORDER BY raw_kunnr) = 1
