-- Open balance, overdue part and lines per collector at the latest pull.
WITH ageing AS (
  SELECT * FROM (WITH open_items AS (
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
        CAST(NULL AS DATE) AS clearing_date,
        CAST(NULL AS VARCHAR) AS clearing_doc,
        CASE WHEN TRY_CAST(NULLIF(TRIM(AUGGJ), '') AS INTEGER) <> 0 THEN TRY_CAST(NULLIF(TRIM(AUGGJ), '') AS INTEGER) END AS clearing_year,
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
      FROM open_lines
      WHERE TRIM(MANDT) = '310'
    )
    SELECT * EXCLUDE (EXTRACTED_AT, raw_kunnr) FROM t
    QUALIFY ROW_NUMBER() OVER (PARTITION BY company, customer_id, fiscal_year, doc_id, line_no
                               ORDER BY EXTRACTED_AT DESC, raw_kunnr) = 1)
  ),
  customers AS (
    SELECT * FROM (WITH c AS (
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
    QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY raw_kunnr) = 1)
  ),
  credit AS (
    SELECT * FROM (WITH c AS (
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
    QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY raw_kunnr) = 1)
  ),
  customer_types AS (
    SELECT c.customer_id, c.tax_id, c.name,
      CASE WHEN starts_with(c.name, 'ZENTIKPAY') OR starts_with(c.name, 'VOLQRA')
                OR c.name = 'ORBELPAGO SETTLEMENT' THEN 'GATEWAY'
           WHEN starts_with(c.name, 'TIANGUIX') OR contains(c.name, 'BAZAR EN LINEA') THEN 'MARKETPLACE'
           WHEN k.credit_label = 'FILIAL' THEN 'SUBSIDIARY'
           WHEN c.tax_id IS NULL THEN 'NO_TAX_ID'
           WHEN c.tax_id IN ('GEN010101000', 'GEX010101000') THEN 'GENERIC'
           ELSE 'STANDARD' END AS customer_type
    FROM customers c LEFT JOIN credit k ON k.customer_id = c.customer_id
  ),
  routes AS (
    SELECT NULLIF(TRIM(KVGR1), '') AS route, NULLIF(TRIM(BEZEI), '') AS route_name
    FROM route_names WHERE TRIM(MANDT) = '310' AND TRIM(SPRAS) = 'S'
    QUALIFY ROW_NUMBER() OVER (PARTITION BY NULLIF(TRIM(KVGR1), '')
                               ORDER BY NULLIF(TRIM(BEZEI), '') NULLS LAST) = 1
  ),
  sales_areas_clean AS (
    SELECT a.customer_id, a.sales_org, a.channel, a.division, a.region, a.route,
           r.route_name, a.payment_terms, a.shipping_code, a.order_block, a.sales_office,
           a.customer_group, a.created
    FROM (
      SELECT NULLIF(CASE WHEN LTRIM(TRIM(KUNNR), '0') = '' AND TRIM(KUNNR) <> '' THEN '0' ELSE LTRIM(TRIM(KUNNR), '0') END, '') AS customer_id, TRIM(VKORG) AS sales_org, TRIM(VTWEG) AS channel,
        TRIM(SPART) AS division, NULLIF(TRIM(BZIRK), '') AS region, NULLIF(TRIM(KVGR1), '') AS route,
        NULLIF(TRIM(ZTERM), '') AS payment_terms,
        CASE WHEN LENGTH(NULLIF(TRIM(VSBED), '')) = 1 THEN '0' || TRIM(VSBED)
             ELSE NULLIF(TRIM(VSBED), '') END AS shipping_code,
        NULLIF(TRIM(AUFSD), '') AS order_block, NULLIF(TRIM(VKBUR), '') AS sales_office,
        NULLIF(TRIM(KDGRP), '') AS customer_group, CASE WHEN regexp_full_match(TRIM(ERDAT), '[0-9]{8}') THEN TRY_STRPTIME(TRIM(ERDAT), '%Y%m%d')::DATE END AS created, KUNNR AS raw_kunnr
      FROM sales_areas
      WHERE TRIM(MANDT) = '310' AND TRIM(VKORG) = '1100' AND TRIM(LOEVM) <> 'X'
      QUALIFY ROW_NUMBER() OVER (PARTITION BY NULLIF(CASE WHEN LTRIM(TRIM(KUNNR), '0') = '' AND TRIM(KUNNR) <> '' THEN '0' ELSE LTRIM(TRIM(KUNNR), '0') END, ''), TRIM(VKORG), TRIM(VTWEG), TRIM(SPART)
                                 ORDER BY KUNNR) = 1
    ) a LEFT JOIN routes r ON r.route = a.route
  ),
  employees AS (
    SELECT * FROM (SELECT NULLIF(TRIM(PERNR), '') AS employee_id, NULLIF(TRIM(ENAME), '') AS name
    FROM employees
    WHERE TRIM(MANDT) = '310' AND TRIM(ENDDA) = '99991231' AND NULLIF(TRIM(PERNR), '') IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY NULLIF(TRIM(PERNR), '')
                               ORDER BY TRIM(BEGDA) DESC, TRIM(SUBTY)) = 1)
  ),
  partner_roles_clean AS (
    SELECT p.customer_id, p.sales_org, p.channel, p.division, p.role, p.counter,
      CASE p.role WHEN 'AG' THEN 'sold-to' WHEN 'RE' THEN 'bill-to' WHEN 'RG' THEN 'payer'
        WHEN 'WE' THEN 'ship-to' WHEN 'VE' THEN 'salesperson' WHEN 'GR' THEN 'regional manager'
        WHEN 'E1' THEN 'credit analyst' WHEN 'E2' THEN 'telesales' WHEN 'CC' THEN 'field collector'
        WHEN 'ZP' THEN 'payment clerk' WHEN 'Z1' THEN 'carrier 1' WHEN 'Z2' THEN 'carrier 2'
        WHEN 'Z3' THEN 'carrier 3' WHEN 'Z4' THEN 'carrier 4' END AS role_name,
      p.partner_customer, p.employee_id, e.name AS employee_name, p.carrier_id, p.is_default
    FROM (
      SELECT NULLIF(CASE WHEN LTRIM(TRIM(KUNNR), '0') = '' AND TRIM(KUNNR) <> '' THEN '0' ELSE LTRIM(TRIM(KUNNR), '0') END, '') AS customer_id, TRIM(VKORG) AS sales_org, TRIM(VTWEG) AS channel,
        TRIM(SPART) AS division, TRIM(PARVW) AS role, TRIM(PARZA) AS counter,
        NULLIF(CASE WHEN LTRIM(TRIM(KUNN2), '0') = '' AND TRIM(KUNN2) <> '' THEN '0' ELSE LTRIM(TRIM(KUNN2), '0') END, '') AS partner_customer, NULLIF(TRIM(PERNR), '') AS employee_id,
        NULLIF(TRIM(LIFNR), '') AS carrier_id, COALESCE(TRIM(DEFPA) = 'X', FALSE) AS is_default
      FROM partner_roles
      WHERE TRIM(MANDT) = '310' AND TRIM(VKORG) = '1100'
      QUALIFY ROW_NUMBER() OVER (PARTITION BY NULLIF(CASE WHEN LTRIM(TRIM(KUNNR), '0') = '' AND TRIM(KUNNR) <> '' THEN '0' ELSE LTRIM(TRIM(KUNNR), '0') END, ''), TRIM(VKORG), TRIM(VTWEG), TRIM(SPART),
                                              TRIM(PARVW), TRIM(PARZA) ORDER BY KUNNR) = 1
    ) p LEFT JOIN employee_names e ON e.employee_id = p.employee_id
  ),
  partners AS (
    SELECT customer_id, sales_org, channel, division,
      MAX(CASE WHEN role = 'VE' THEN employee_id END) AS salesperson_id,
      MAX(CASE WHEN role = 'VE' THEN employee_name END) AS salesperson_name,
      MAX(CASE WHEN role = 'E1' THEN employee_id END) AS analyst_id,
      MAX(CASE WHEN role = 'E1' THEN employee_name END) AS analyst_name,
      MAX(CASE WHEN role = 'GR' THEN employee_id END) AS manager_id,
      MAX(CASE WHEN role = 'GR' THEN employee_name END) AS manager_name,
      MAX(CASE WHEN role = 'CC' THEN employee_id END) AS field_collector_id,
      MAX(CASE WHEN role = 'CC' THEN employee_name END) AS field_collector_name
    FROM (
      SELECT * FROM partner_roles_clean WHERE role IN ('VE', 'E1', 'GR', 'CC')
      QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, sales_org, channel, division, role
                                 ORDER BY counter NULLS LAST) = 1
    ) GROUP BY customer_id, sales_org, channel, division
  ),
  status AS (
    SELECT a.customer_id, a.sales_org, a.channel, a.division, a.region, a.route, a.route_name,
      a.payment_terms, p.salesperson_id, p.salesperson_name, p.analyst_id, p.analyst_name,
      p.manager_id, p.manager_name, c.tax_id,
      CASE WHEN a.channel NOT IN ('10', '20', '40', '60') OR LEFT(a.customer_id, 1) IN ('5', '6', '7', '9')
             THEN 'OUT_OF_SCOPE'
           WHEN starts_with(a.route_name, 'LG-') OR a.region = 'RGLEG'
                OR contains(p.salesperson_name, 'JURIDICO') OR contains(p.analyst_name, 'JURIDICO')
             THEN 'LEGAL'
           WHEN starts_with(a.route_name, '6') OR contains(p.salesperson_name, 'INACTIVOS')
             THEN 'INACTIVE'
           WHEN c.tax_id IS NOT NULL AND c.tax_id NOT IN ('GEN010101000', 'GEX010101000')
                AND a.order_block IS NULL AND p.salesperson_id IS NOT NULL THEN 'ACTIVE'
           ELSE 'REVIEW' END AS status
    FROM sales_areas_clean a
    LEFT JOIN customers c ON c.customer_id = a.customer_id
    LEFT JOIN partners p ON p.customer_id = a.customer_id AND p.sales_org = a.sales_org
                        AND p.channel = a.channel AND p.division = a.division
  ),
  representative AS (
    SELECT customer_id, sales_org, channel, division, region, route, route_name,
      payment_terms, salesperson_id, salesperson_name, manager_id, manager_name, status
    FROM status
    QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY
      CASE status WHEN 'ACTIVE' THEN 0 WHEN 'LEGAL' THEN 1 WHEN 'REVIEW' THEN 2
                  WHEN 'INACTIVE' THEN 3 WHEN 'OUT_OF_SCOPE' THEN 4 ELSE 5 END,
      channel NULLS LAST, division NULLS LAST, sales_org NULLS LAST) = 1
  ),
  commercial_hist AS (
    SELECT customer_id || '|2022-01-01' AS version_key, *, DATE '2022-01-01' AS valid_from,
           CAST(NULL AS DATE) AS valid_to FROM representative
  ),
  credit_profile AS (
    SELECT k.customer_id, k.credit_limit, k.credit_block, k.risk_class, k.credit_label,
           k.credit_group, p.analyst_id, p.analyst_name, p.field_collector_id, p.field_collector_name
    FROM credit k
    LEFT JOIN representative r ON r.customer_id = k.customer_id
    LEFT JOIN partners p ON p.customer_id = r.customer_id AND p.sales_org = r.sales_org
                        AND p.channel = r.channel AND p.division = r.division
  ),
  credit_hist AS (
    SELECT customer_id || '|2022-01-01' AS version_key, *, DATE '2022-01-01' AS valid_from,
           CAST(NULL AS DATE) AS valid_to FROM credit_profile
  ),
  as_of AS (
    SELECT CAST(MAX(EXTRACTED_AT) AS DATE) AS as_of FROM open_lines
  )
  , o AS (
    SELECT o.*, t.customer_type, a.as_of,
      CASE WHEN o.due_date < a.as_of THEN CAST(DATEDIFF('day', o.due_date, a.as_of) AS INTEGER) END AS d
    FROM open_items o JOIN customer_types t ON t.customer_id = o.customer_id, as_of a
    WHERE o.doc_type <> 'SA' AND t.customer_type <> 'NO_TAX_ID'
  )
  SELECT o.company, o.customer_id, o.fiscal_year, o.doc_id, o.line_no, o.doc_type, o.doc_date, o.due_date,
    o.side, o.amount, CAST(CASE WHEN o.side = 'H' THEN -o.amount ELSE o.amount END AS DECIMAL(15,2)) AS signed_amount,
    o.d AS days_overdue,
    CASE WHEN o.d IS NULL THEN 'NOT_DUE' WHEN o.d <= 16 THEN 'GRACE_1_16' WHEN o.d <= 31 THEN 'OVERDUE_17_31'
         WHEN o.d <= 180 THEN 'OVERDUE_32_180' ELSE 'OVERDUE_181_PLUS' END AS band,
    o.customer_type, hc.channel, hc.status, hc.version_key AS commercial_key, hk.version_key AS credit_key
  FROM o
  JOIN commercial_hist hc ON hc.customer_id = o.customer_id AND o.as_of >= hc.valid_from
       AND (hc.valid_to IS NULL OR o.as_of <= hc.valid_to)
  LEFT JOIN credit_hist hk ON hk.customer_id = o.customer_id AND o.as_of >= hk.valid_from
       AND (hk.valid_to IS NULL OR o.as_of <= hk.valid_to)
  WHERE hc.channel IN ('10', '40', '60') AND hc.status <> 'OUT_OF_SCOPE')
),
a AS (
  SELECT g.*, COALESCE(NULLIF(UPPER(TRIM(k.analyst_name)), ''), '(UNASSIGNED)') AS collector_key
  FROM ageing g LEFT JOIN credit_hist k ON k.version_key = g.credit_key
),
s AS (
  SELECT a.collector_key, c.collection_type, COUNT(DISTINCT a.customer_id) AS customers, COUNT(*) AS open_lines,
    CAST(COALESCE(SUM(a.signed_amount), 0) AS DECIMAL(19,2)) AS balance,
    CAST(COALESCE(SUM(CASE WHEN a.days_overdue >= 17 THEN a.signed_amount END), 0) AS DECIMAL(19,2)) AS overdue,
    COUNT(CASE WHEN a.days_overdue >= 17 THEN 1 END) AS overdue_lines
  FROM a LEFT JOIN collectors c ON c.collector_key = a.collector_key GROUP BY 1, 2
)
SELECT *, CASE WHEN balance <> 0 THEN CAST(overdue AS DOUBLE) / CAST(balance AS DOUBLE) END AS overdue_share FROM s
