-- Dunning data per customer, company and dunning area.
WITH c AS (
  SELECT
    NULLIF(CASE WHEN LTRIM(TRIM(KUNNR), '0') = '' AND TRIM(KUNNR) <> '' THEN '0'
                ELSE LTRIM(TRIM(KUNNR), '0') END, '') AS customer_id,
    NULLIF(TRIM(BUKRS), '') AS company, TRIM(MABER) AS dunning_area,
    NULLIF(TRIM(MAHNA), '') AS procedure, NULLIF(TRIM(MAHNS), '') AS level,
    CASE WHEN regexp_full_match(TRIM(MADAT), '[0-9]{8}')
         THEN TRY_STRPTIME(TRIM(MADAT), '%Y%m%d')::DATE END AS last_dunned,
    KUNNR AS raw_kunnr
  FROM dunning_areas
  WHERE TRIM(MANDT) = '310'
)
SELECT * EXCLUDE (raw_kunnr) FROM c
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, company, dunning_area ORDER BY raw_kunnr) = 1
