-- Credit master of the real credit area with money defaults.
WITH c AS (
  SELECT
    NULLIF(CASE WHEN LTRIM(TRIM(KUNNR), '0') = '' AND TRIM(KUNNR) <> '' THEN '0'
                ELSE LTRIM(TRIM(KUNNR), '0') END, '') AS customer_id,
    NULLIF(CASE WHEN LTRIM(TRIM(KNKLI), '0') = '' AND TRIM(KNKLI) <> '' THEN '0'
                ELSE LTRIM(TRIM(KNKLI), '0') END, '') AS parent_id,
    CAST(COALESCE(KLIMK, 0) AS DECIMAL(15,2)) AS credit_limit,
    CAST(COALESCE(SKFOR, 0) AS DECIMAL(15,2)) AS open_invoices,
    CAST(COALESCE(SAUFT, 0) AS DECIMAL(15,2)) AS open_orders,
    CAST(NULLIF(DBEKR, 0) AS DECIMAL(15,2)) AS recommended_limit,
    NULLIF(TRIM(CRBLB), '') AS credit_block, NULLIF(TRIM(CTLPC), '') AS risk_class,
    NULLIF(TRIM(KRAUS), '') AS credit_label, NULLIF(TRIM(GRUPP), '') AS credit_group,
    NULLIF(TRIM(SBGRP), '') AS responsible_group,
    CASE WHEN regexp_full_match(TRIM(ERDAT), '[0-9]{8}')
         THEN TRY_STRPTIME(TRIM(ERDAT), '%Y%m%d')::DATE END AS created,
    CASE WHEN regexp_full_match(TRIM(AEDAT), '[0-9]{8}')
         THEN TRY_STRPTIME(TRIM(AEDAT), '%Y%m%d')::DATE END AS changed,
    KUNNR AS raw_kunnr
  FROM credit_master
  WHERE TRIM(MANDT) = '310' AND TRIM(KKBER) = '1100'
)
SELECT * EXCLUDE (raw_kunnr) FROM c
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY raw_kunnr) = 1
