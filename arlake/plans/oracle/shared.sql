-- Tables that several statements build on, each written once. A statement gets those it names.

-- block routes
  SELECT NULLIF(TRIM(KVGR1), '') AS route, NULLIF(TRIM(BEZEI), '') AS route_name
  FROM route_names WHERE TRIM(MANDT) = '310' AND TRIM(SPRAS) = 'S'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY NULLIF(TRIM(KVGR1), '')
                             ORDER BY NULLIF(TRIM(BEZEI), '') NULLS LAST) = 1

-- block sales_areas_clean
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

-- block customers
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

-- block employee_names
  SELECT * FROM (SELECT NULLIF(TRIM(PERNR), '') AS employee_id, NULLIF(TRIM(ENAME), '') AS name
  FROM employees
  WHERE TRIM(MANDT) = '310' AND TRIM(ENDDA) = '99991231' AND NULLIF(TRIM(PERNR), '') IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY NULLIF(TRIM(PERNR), '')
                             ORDER BY TRIM(BEGDA) DESC, TRIM(SUBTY)) = 1)

-- block partner_roles_clean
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

-- block partners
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

-- block status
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

-- block cleared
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

-- block open_items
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

-- block accounts
  SELECT * FROM (WITH b AS (
    SELECT NULLIF(TRIM(HKONT), '') AS gl_account, NULLIF(TRIM(BELNR), '') AS doc_id,
      TRY_CAST(NULLIF(TRIM(GJAHR), '') AS INTEGER) AS fiscal_year,
      NULLIF(TRIM(BLART), '') AS doc_type
    FROM bank_lines WHERE TRIM(MANDT) = '310'
    QUALIFY ROW_NUMBER() OVER (PARTITION BY NULLIF(TRIM(BUKRS), ''), NULLIF(TRIM(HKONT), ''),
        TRY_CAST(NULLIF(TRIM(GJAHR), '') AS INTEGER), NULLIF(TRIM(BELNR), ''),
        TRY_CAST(NULLIF(TRIM(BUZEI), '') AS INTEGER) ORDER BY EXTRACTED_AT DESC) = 1
  )
  SELECT doc_id, fiscal_year, MIN(gl_account) AS gl_account
  FROM b WHERE doc_type = 'DZ' GROUP BY doc_id, fiscal_year)

-- block bank
  SELECT * FROM (WITH b AS (
    SELECT NULLIF(TRIM(BUKRS), '') AS company, NULLIF(TRIM(HKONT), '') AS gl_account,
      TRY_CAST(NULLIF(TRIM(GJAHR), '') AS INTEGER) AS fiscal_year,
      NULLIF(TRIM(BELNR), '') AS doc_id, TRY_CAST(NULLIF(TRIM(BUZEI), '') AS INTEGER) AS line_no,
      NULLIF(TRIM(BLART), '') AS doc_type, NULLIF(TRIM(SHKZG), '') AS side,
      CAST(COALESCE(DMBTR, 0) AS DECIMAL(15,2)) AS amount,
      CASE WHEN regexp_full_match(TRIM(BUDAT), '[0-9]{8}')
           THEN TRY_STRPTIME(TRIM(BUDAT), '%Y%m%d')::DATE END AS posting_date,
      CASE WHEN regexp_full_match(TRIM(BLDAT), '[0-9]{8}')
           THEN TRY_STRPTIME(TRIM(BLDAT), '%Y%m%d')::DATE END AS doc_date,
      CASE WHEN regexp_full_match(TRIM(VALUT), '[0-9]{8}')
           THEN TRY_STRPTIME(TRIM(VALUT), '%Y%m%d')::DATE END AS value_date,
      CASE WHEN regexp_full_match(TRIM(AUGDT), '[0-9]{8}')
           THEN TRY_STRPTIME(TRIM(AUGDT), '%Y%m%d')::DATE END AS clearing_date,
      NULLIF(TRIM(AUGBL), '') AS clearing_doc,
      CASE WHEN TRY_CAST(NULLIF(TRIM(AUGGJ), '') AS INTEGER) <> 0
           THEN TRY_CAST(NULLIF(TRIM(AUGGJ), '') AS INTEGER) END AS clearing_year,
      NULLIF(TRIM(ZUONR), '') AS assignment, NULLIF(TRIM(SGTXT), '') AS text,
      COALESCE(TRIM(XOPVW) = 'X', FALSE) AS open_item_flag, EXTRACTED_AT
    FROM bank_lines WHERE TRIM(MANDT) = '310'
  )
  SELECT * EXCLUDE (EXTRACTED_AT), clearing_doc IS NOT NULL AS is_cleared FROM b
  QUALIFY ROW_NUMBER() OVER (PARTITION BY company, gl_account, fiscal_year, doc_id, line_no
                             ORDER BY EXTRACTED_AT DESC) = 1)

-- block representative
  SELECT customer_id, sales_org, channel, division, region, route, route_name,
    payment_terms, salesperson_id, salesperson_name, manager_id, manager_name, status
  FROM status
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY
    CASE status WHEN 'ACTIVE' THEN 0 WHEN 'LEGAL' THEN 1 WHEN 'REVIEW' THEN 2
                WHEN 'INACTIVE' THEN 3 WHEN 'OUT_OF_SCOPE' THEN 4 ELSE 5 END,
    channel NULLS LAST, division NULLS LAST, sales_org NULLS LAST) = 1

-- block commercial_hist
  SELECT customer_id || '|2022-01-01' AS version_key, *, DATE '2022-01-01' AS valid_from,
         CAST(NULL AS DATE) AS valid_to FROM representative

-- block credit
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

-- block credit_profile
  SELECT k.customer_id, k.credit_limit, k.credit_block, k.risk_class, k.credit_label,
         k.credit_group, p.analyst_id, p.analyst_name, p.field_collector_id, p.field_collector_name
  FROM credit k
  LEFT JOIN representative r ON r.customer_id = k.customer_id
  LEFT JOIN partners p ON p.customer_id = r.customer_id AND p.sales_org = r.sales_org
                      AND p.channel = r.channel AND p.division = r.division

-- block credit_hist
  SELECT customer_id || '|2022-01-01' AS version_key, *, DATE '2022-01-01' AS valid_from,
         CAST(NULL AS DATE) AS valid_to FROM credit_profile

-- block scope
  SELECT DISTINCT customer_id FROM commercial_hist
  WHERE channel IN ('10', '40', '60') AND status <> 'OUT_OF_SCOPE' AND customer_id IS NOT NULL

-- block customer_types
  SELECT c.customer_id, c.tax_id, c.name,
    CASE WHEN starts_with(c.name, 'ZENTIKPAY') OR starts_with(c.name, 'VOLQRA')
              OR c.name = 'ORBELPAGO SETTLEMENT' THEN 'GATEWAY'
         WHEN starts_with(c.name, 'TIANGUIX') OR contains(c.name, 'BAZAR EN LINEA') THEN 'MARKETPLACE'
         WHEN k.credit_label = 'FILIAL' THEN 'SUBSIDIARY'
         WHEN c.tax_id IS NULL THEN 'NO_TAX_ID'
         WHEN c.tax_id IN ('GEN010101000', 'GEX010101000') THEN 'GENERIC'
         ELSE 'STANDARD' END AS customer_type
  FROM customers c LEFT JOIN credit k ON k.customer_id = c.customer_id

-- block counted
  SELECT c.company, c.customer_id, c.fiscal_year, c.doc_id, c.line_no, c.clearing_doc AS clearing_doc,
    c.clearing_year AS clearing_year, c.doc_date, c.posting_date, c.clearing_date AS clearing_date,
    CAST(CASE WHEN c.side = 'H' THEN c.amount ELSE -c.amount END AS DECIMAL(15,2)) AS amount,
    c.text, c.posting_key, a.gl_account, hc.version_key AS commercial_key, hk.version_key AS credit_key
  FROM cleared c
  LEFT JOIN accounts a ON a.doc_id = c.doc_id AND a.fiscal_year = c.fiscal_year
  LEFT JOIN commercial_hist hc ON hc.customer_id = c.customer_id AND c.posting_date >= hc.valid_from
       AND (hc.valid_to IS NULL OR c.posting_date <= hc.valid_to)
  LEFT JOIN credit_hist hk ON hk.customer_id = c.customer_id AND c.posting_date >= hk.valid_from
       AND (hk.valid_to IS NULL OR c.posting_date <= hk.valid_to)
  WHERE c.doc_type = 'DZ'
    AND (c.text = 'Depósito identificado auto' OR (c.posting_key = '11' AND c.text IS NULL))
    AND EXISTS (SELECT 1 FROM scope s WHERE s.customer_id = c.customer_id)
    AND NOT EXISTS (SELECT 1 FROM cleared h WHERE h.doc_type = 'DZ' AND h.posting_key = '11'
                    AND h.clearing_doc = c.doc_id)
    AND NOT EXISTS (SELECT 1 FROM customer_types t WHERE t.customer_type = 'GATEWAY'
                    AND t.customer_id = c.customer_id)
    AND (a.gl_account IS NULL OR a.gl_account NOT IN ('1029900900', '1029900901'))
    AND NOT EXISTS (SELECT 1 FROM open_items o WHERE o.company = c.company
         AND o.customer_id = c.customer_id AND o.fiscal_year = c.fiscal_year
         AND o.doc_id = c.doc_id AND o.line_no = c.line_no)

-- block headers
  SELECT * FROM (WITH h AS (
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
                             ORDER BY EXTRACTED_AT DESC) = 1)

-- block mirrors
  SELECT c.company, c.customer_id, c.fiscal_year, c.doc_id, c.line_no, c.clearing_doc AS clearing_doc,
    c.clearing_year AS clearing_year, c.doc_date, c.posting_date, c.clearing_date AS clearing_date,
    CAST(CASE WHEN c.side = 'H' THEN c.amount ELSE -c.amount END AS DECIMAL(15,2)) AS amount,
    c.text, c.posting_key, a.gl_account, hc.version_key AS commercial_key, hk.version_key AS credit_key
  FROM cleared c
  LEFT JOIN accounts a ON a.doc_id = c.doc_id AND a.fiscal_year = c.fiscal_year
  LEFT JOIN commercial_hist hc ON hc.customer_id = c.customer_id AND c.posting_date >= hc.valid_from
       AND (hc.valid_to IS NULL OR c.posting_date <= hc.valid_to)
  LEFT JOIN credit_hist hk ON hk.customer_id = c.customer_id AND c.posting_date >= hk.valid_from
       AND (hk.valid_to IS NULL OR c.posting_date <= hk.valid_to)
  WHERE c.doc_type = 'DZ'
    AND EXISTS (SELECT 1 FROM counted p JOIN headers h ON h.company = p.company
                AND h.reversal_doc = p.doc_id AND h.reversal_year = p.fiscal_year
                AND h.reversal_indicator = '2'
                WHERE h.fiscal_year = c.fiscal_year AND h.doc_id = c.doc_id
                  AND p.company = c.company AND p.customer_id = c.customer_id
                  AND p.line_no = c.line_no
                  AND -p.amount = CASE WHEN c.side = 'H' THEN c.amount ELSE -c.amount END)
    AND NOT EXISTS (SELECT 1 FROM counted x WHERE x.company = c.company
                    AND x.customer_id = c.customer_id AND x.fiscal_year = c.fiscal_year
                    AND x.doc_id = c.doc_id AND x.line_no = c.line_no)
    AND NOT EXISTS (SELECT 1 FROM open_items o WHERE o.company = c.company
         AND o.customer_id = c.customer_id AND o.fiscal_year = c.fiscal_year
         AND o.doc_id = c.doc_id AND o.line_no = c.line_no)

-- block with_mirrors
  SELECT * FROM counted UNION ALL SELECT * FROM mirrors

-- block payments
  SELECT x.* FROM with_mirrors x
  WHERE NOT EXISTS (
    SELECT 1 FROM headers h
    WHERE h.company = x.company AND h.fiscal_year = x.fiscal_year AND h.doc_id = x.doc_id
      AND h.reversal_indicator = '2'
      AND NOT EXISTS (SELECT 1 FROM with_mirrors o WHERE o.company = x.company
                      AND o.customer_id = x.customer_id AND o.fiscal_year = h.reversal_year
                      AND o.doc_id = h.reversal_doc AND o.line_no = x.line_no
                      AND o.amount = -x.amount))

-- block inv_lines
  SELECT company, customer_id, fiscal_year, doc_id, line_no, clearing_doc, clearing_year, doc_type,
    doc_date, due_date, posting_date, clearing_date, amount, posting_key, TRUE AS is_cleared FROM cleared c
  WHERE c.side = 'S' AND (starts_with(c.doc_type, 'F') OR c.doc_type = 'D1')
    AND EXISTS (SELECT 1 FROM scope s WHERE s.customer_id = c.customer_id)
    AND NOT EXISTS (SELECT 1 FROM open_items o WHERE o.company = c.company
         AND o.customer_id = c.customer_id AND o.fiscal_year = c.fiscal_year
         AND o.doc_id = c.doc_id AND o.line_no = c.line_no)
  UNION ALL
  SELECT company, customer_id, fiscal_year, doc_id, line_no, CAST(NULL AS VARCHAR),
    CAST(NULL AS INTEGER), doc_type, doc_date, due_date, posting_date, CAST(NULL AS DATE), amount,
    posting_key, FALSE FROM open_items o
  WHERE o.side = 'S' AND (starts_with(o.doc_type, 'F') OR o.doc_type = 'D1')
    AND EXISTS (SELECT 1 FROM scope s WHERE s.customer_id = o.customer_id)

-- block invoices
  SELECT i.*, hc.version_key AS commercial_key, hk.version_key AS credit_key
  FROM inv_lines i
  LEFT JOIN commercial_hist hc ON hc.customer_id = i.customer_id AND i.posting_date >= hc.valid_from
       AND (hc.valid_to IS NULL OR i.posting_date <= hc.valid_to)
  LEFT JOIN credit_hist hk ON hk.customer_id = i.customer_id AND i.posting_date >= hk.valid_from
       AND (hk.valid_to IS NULL OR i.posting_date <= hk.valid_to)

-- block group_links
  SELECT p.company, p.customer_id, p.fiscal_year AS pay_year, p.doc_id AS pay_doc,
    p.line_no AS pay_line, i.fiscal_year AS inv_year, i.doc_id AS inv_doc, i.line_no AS inv_line,
    p.clearing_doc, p.clearing_date, 'GROUP' AS rule
  FROM payments p JOIN invoices i
    ON i.clearing_doc = p.clearing_doc AND i.clearing_year = p.clearing_year

-- block guard
  SELECT clearing_doc AS child_doc, COUNT(DISTINCT doc_id) AS payments_in
  FROM cleared WHERE doc_type = 'DZ' AND side = 'H' AND posting_key IN ('11', '15')
    AND clearing_doc IS NOT NULL GROUP BY clearing_doc

-- block guarded
  SELECT p.* FROM payments p LEFT JOIN guard g ON g.child_doc = p.clearing_doc
  WHERE p.posting_key IN ('11', '15') AND p.clearing_doc IS NOT NULL
    AND COALESCE(g.payments_in, 1) = 1

-- block hops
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
  ), edges AS (
    SELECT DISTINCT doc_id AS child_doc, clearing_doc AS final_group, clearing_year AS final_year
    FROM cleared WHERE doc_type = 'DZ' AND posting_key = '15' AND clearing_doc IS NOT NULL
  ), guard AS (
    SELECT clearing_doc AS child_doc, COUNT(DISTINCT doc_id) AS payments_in
    FROM cleared WHERE doc_type = 'DZ' AND side = 'H' AND posting_key IN ('11', '15')
      AND clearing_doc IS NOT NULL GROUP BY clearing_doc
  )
  SELECT e.child_doc, e.final_group, e.final_year, g.payments_in
  FROM edges e LEFT JOIN guard g ON g.child_doc = e.child_doc)

-- block second_hop
  SELECT DISTINCT p.company, p.customer_id, p.fiscal_year AS pay_year, p.doc_id AS pay_doc,
    p.line_no AS pay_line, i.fiscal_year AS inv_year, i.doc_id AS inv_doc, i.line_no AS inv_line,
    h.final_group AS clearing_doc, p.clearing_date, 'SECOND_HOP' AS rule
  FROM guarded p
  JOIN hops h ON h.child_doc = p.clearing_doc
  JOIN invoices i ON i.clearing_doc = h.final_group AND i.clearing_year = h.final_year
  WHERE NOT EXISTS (SELECT 1 FROM invoices f WHERE f.clearing_doc = p.clearing_doc
                    AND f.clearing_year = p.clearing_year)

-- block reference
  SELECT DISTINCT p.company, p.customer_id, p.fiscal_year AS pay_year, p.doc_id AS pay_doc,
    p.line_no AS pay_line, i.fiscal_year AS inv_year, i.doc_id AS inv_doc, i.line_no AS inv_line,
    p.clearing_doc, p.clearing_date, 'REFERENCE' AS rule
  FROM guarded p
  JOIN open_items a ON a.doc_id = p.clearing_doc AND a.doc_type = 'DZ' AND a.posting_key = '15'
       AND a.ref_doc IS NOT NULL AND a.ref_doc <> 'V'
  JOIN invoices i ON i.doc_id = a.ref_doc AND i.fiscal_year = a.ref_year AND NOT i.is_cleared

-- block bridge
  SELECT * FROM (
    SELECT * FROM group_links UNION ALL SELECT * FROM second_hop UNION ALL SELECT * FROM reference)
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY company, pay_year, pay_doc, pay_line, inv_year, inv_doc, inv_line
    ORDER BY CASE rule WHEN 'GROUP' THEN 0 WHEN 'SECOND_HOP' THEN 1 ELSE 2 END,
             customer_id NULLS LAST, clearing_doc NULLS LAST) = 1

-- block open_pay
  SELECT c.company, c.customer_id, c.fiscal_year, c.doc_id, c.line_no, CAST(NULL AS VARCHAR) AS clearing_doc,
    CAST(NULL AS INTEGER) AS clearing_year, c.doc_date, c.posting_date, CAST(NULL AS DATE) AS clearing_date,
    CAST(CASE WHEN c.side = 'H' THEN c.amount ELSE -c.amount END AS DECIMAL(15,2)) AS amount,
    c.text, c.posting_key, a.gl_account, hc.version_key AS commercial_key, hk.version_key AS credit_key
  FROM open_items c
  LEFT JOIN accounts a ON a.doc_id = c.doc_id AND a.fiscal_year = c.fiscal_year
  LEFT JOIN commercial_hist hc ON hc.customer_id = c.customer_id AND c.posting_date >= hc.valid_from
       AND (hc.valid_to IS NULL OR c.posting_date <= hc.valid_to)
  LEFT JOIN credit_hist hk ON hk.customer_id = c.customer_id AND c.posting_date >= hk.valid_from
       AND (hk.valid_to IS NULL OR c.posting_date <= hk.valid_to)
  WHERE c.doc_type = 'DZ'
    AND (c.text = 'Depósito identificado auto' OR (c.posting_key = '11' AND c.text IS NULL))
    AND EXISTS (SELECT 1 FROM scope s WHERE s.customer_id = c.customer_id)
    AND NOT EXISTS (SELECT 1 FROM cleared h WHERE h.doc_type = 'DZ' AND h.posting_key = '11'
                    AND h.clearing_doc = c.doc_id)
    AND NOT EXISTS (SELECT 1 FROM customer_types t WHERE t.customer_type = 'GATEWAY'
                    AND t.customer_id = c.customer_id)
    AND (a.gl_account IS NULL OR a.gl_account NOT IN ('1029900900', '1029900901'))

-- block unapplied
  SELECT p.company, p.customer_id, p.fiscal_year, p.doc_id, p.line_no, p.clearing_doc,
    p.clearing_date,
    CASE WHEN h.reversal_indicator IN ('1', '2') THEN 'REVERSED'
         WHEN p.posting_key NOT IN ('11', '15') THEN 'TECHNICAL_LINE'
         WHEN NOT EXISTS (SELECT 1 FROM hops e WHERE e.child_doc = p.clearing_doc) THEN 'NO_HOP'
         WHEN NOT EXISTS (SELECT 1 FROM hops e JOIN invoices i ON i.is_cleared
                          AND i.clearing_doc = e.final_group AND i.clearing_year = e.final_year
                          WHERE e.child_doc = p.clearing_doc) THEN 'NO_INVOICE'
         WHEN (SELECT MAX(g.payments_in) FROM guard g WHERE g.child_doc = p.clearing_doc) > 1
           THEN 'AMBIGUOUS_CHAIN'
         ELSE 'UNEXPLAINED' END AS reason
  FROM payments p
  LEFT JOIN headers h ON h.company = p.company AND h.fiscal_year = p.fiscal_year AND h.doc_id = p.doc_id
  WHERE NOT EXISTS (SELECT 1 FROM bridge b WHERE b.company = p.company AND b.pay_year = p.fiscal_year
                    AND b.pay_doc = p.doc_id AND b.pay_line = p.line_no)
  UNION ALL
  SELECT company, customer_id, fiscal_year, doc_id, line_no, CAST(NULL AS VARCHAR), CAST(NULL AS DATE),
    CASE WHEN posting_key NOT IN ('11', '15') THEN 'TECHNICAL_LINE' ELSE 'PENDING' END
  FROM open_pay

-- block as_of
  SELECT CAST(MAX(EXTRACTED_AT) AS DATE) AS as_of FROM open_lines

-- block paid
  SELECT b.company, b.inv_year, b.inv_doc, b.inv_line, MAX(p.doc_date) AS paid_date
  FROM bridge b JOIN payments p ON p.company = b.company AND p.fiscal_year = b.pay_year
    AND p.doc_id = b.pay_doc AND p.line_no = b.pay_line
  GROUP BY b.company, b.inv_year, b.inv_doc, b.inv_line

-- block facts
  SELECT i.*, x.paid_date, CAST(DATEDIFF('day', i.due_date, x.paid_date) AS INTEGER) AS days_late,
    CASE WHEN x.paid_date IS NULL THEN NULL
         WHEN i.due_date < DATE_TRUNC('month', x.paid_date) THEN 'OVERDUE'
         WHEN i.due_date <= LAST_DAY(x.paid_date) THEN 'DUE_IN_MONTH'
         ELSE 'EARLY' END AS timing
  FROM invoices i LEFT JOIN paid x ON x.company = i.company AND x.inv_year = i.fiscal_year
    AND x.inv_doc = i.doc_id AND x.inv_line = i.line_no

-- block calendar
  SELECT d AS day, CAST(YEAR(d) AS INTEGER) AS year, CAST(MONTH(d) AS INTEGER) AS month,
    CAST(QUARTER(d) AS INTEGER) AS quarter, CAST(DAY(d) AS INTEGER) AS day_of_month,
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
     'Octubre', 'Noviembre', 'Diciembre'][MONTH(d)] AS month_name,
    CAST(DAYOFWEEK(d) + 1 AS INTEGER) AS weekday,
    ['Domingo', 'Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado'][DAYOFWEEK(d) + 1] AS day_name,
    DAYOFWEEK(d) IN (0, 6) AS is_weekend, CAST(WEEKOFYEAR(d) AS INTEGER) AS iso_week,
    CAST(YEAR(d) * 100 + MONTH(d) AS INTEGER) AS yyyymm,
    SUBSTRING(['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
     'Octubre', 'Noviembre', 'Diciembre'][MONTH(d)], 1, 3) || ' ' || CAST(YEAR(d) AS VARCHAR) AS month_label
  FROM (SELECT CAST(g AS DATE) AS d FROM as_of,
        generate_series(TIMESTAMP '2022-01-01', CAST(as_of + INTERVAL 1 YEAR AS TIMESTAMP), INTERVAL 1 DAY) t(g))

-- block business
  SELECT day, is_holiday, holiday_name, is_business_day,
    CASE WHEN is_business_day THEN CAST(SUM(CAST(is_business_day AS INTEGER)) OVER
         (PARTITION BY yyyymm ORDER BY day) AS INTEGER) END AS business_day_of_month,
    CAST(SUM(CAST(is_business_day AS INTEGER)) OVER (PARTITION BY yyyymm) AS INTEGER) AS business_days_in_month,
    MIN(CASE WHEN is_business_day THEN day END) OVER (ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
      AS next_business_day
  FROM (
    SELECT c.*, h.name IS NOT NULL AS is_holiday, h.name AS holiday_name,
           NOT c.is_weekend AND h.name IS NULL AS is_business_day
    FROM calendar c LEFT JOIN (VALUES (1, 1, 'Año Nuevo'), (5, 1, 'Día del Trabajo'),
         (9, 16, 'Independencia'), (12, 25, 'Navidad')) h(m, dd, name)
      ON h.m = c.month AND h.dd = c.day_of_month
  )

-- block month
  SELECT CAST(DATE_TRUNC('month', as_of) - INTERVAL 1 MONTH AS DATE) AS ms,
         CAST(LAST_DAY(DATE_TRUNC('month', as_of) - INTERVAL 1 MONTH) AS DATE) AS me FROM as_of

-- block bt_cutoffs
  SELECT CAST(g AS DATE) AS month_start, CAST(LAST_DAY(g) AS DATE) AS month_end,
    (SELECT MIN(b.day) FROM business b WHERE b.business_day_of_month = 4
       AND DATE_TRUNC('month', b.day) = CAST(g AS DATE)) AS cutoff
  FROM month m, generate_series(CAST(MAKE_DATE(YEAR(m.ms) - 2, 1, 1) AS TIMESTAMP), CAST(m.ms AS TIMESTAMP),
                                INTERVAL 1 MONTH) t(g)

-- block bt_port
  SELECT c.month_start, f.amount,
    CASE WHEN DATEDIFF('day', f.due_date, c.cutoff) < 0 AND f.due_date <= c.month_end THEN 'A1'
         WHEN DATEDIFF('day', f.due_date, c.cutoff) < 0 THEN 'A2'
         WHEN DATEDIFF('day', f.due_date, c.cutoff) <= 30 THEN 'B'
         WHEN DATEDIFF('day', f.due_date, c.cutoff) <= 60 THEN 'C'
         WHEN DATEDIFF('day', f.due_date, c.cutoff) <= 90 THEN 'D'
         WHEN DATEDIFF('day', f.due_date, c.cutoff) <= 180 THEN 'E'
         WHEN DATEDIFF('day', f.due_date, c.cutoff) <= 365 THEN 'F' ELSE 'G' END AS bucket,
    CASE WHEN f.paid_date >= c.cutoff AND f.paid_date <= c.month_end THEN f.amount ELSE 0 END AS collected
  FROM facts f
  JOIN bt_cutoffs c ON c.cutoff IS NOT NULL AND f.doc_date < c.month_start AND f.due_date IS NOT NULL
       AND (f.clearing_date IS NULL OR f.clearing_date >= c.cutoff)
  JOIN commercial_hist hc ON hc.customer_id = f.customer_id AND c.cutoff >= hc.valid_from
       AND (hc.valid_to IS NULL OR c.cutoff <= hc.valid_to)
  WHERE hc.channel IN ('10', '40', '60')

-- block all_pay
  SELECT * FROM payments UNION ALL SELECT * FROM open_pay

-- block backtest
  SELECT month_start, t1, t2, t3, budget, cash,
    CASE WHEN budget <> 0 THEN 100.0 * (CAST(cash AS DOUBLE) - budget) / budget END AS error_pct
  FROM (
    SELECT month_start, t1, t2, t1 * CAST(k AS DOUBLE) AS t3,
           t1 + CAST(t2 AS DOUBLE) + t1 * CAST(k AS DOUBLE) AS budget, cash
    FROM (
      SELECT *, CAST(ROUND(SUM(CASE WHEN train THEN CAST(cash AS DOUBLE) - t1 - CAST(t2 AS DOUBLE) END) OVER ()
                     / NULLIF(SUM(CASE WHEN train THEN t1 END) OVER (), 0), 6) AS DECIMAL(12,6)) AS k
      FROM (
        SELECT c.month_start, YEAR(c.month_start) < YEAR(m.ms) AS train, YEAR(c.month_start) = YEAR(m.ms) AS test,
          COALESCE((SELECT SUM(CAST(p.amount AS DOUBLE) * r.rate) FROM bt_port p JOIN (
              SELECT bucket, CASE WHEN SUM(amount) <> 0 THEN CAST(SUM(collected) AS DOUBLE) / CAST(SUM(amount) AS DOUBLE) END
                AS rate FROM bt_port, month mm WHERE YEAR(month_start) < YEAR(mm.ms) GROUP BY bucket) r
              ON r.bucket = p.bucket WHERE p.month_start = c.month_start), 0.0) AS t1,
          CAST(COALESCE((SELECT SUM(a.amount) FROM all_pay a WHERE a.doc_date >= c.month_start
                         AND a.doc_date < c.cutoff), 0) AS DECIMAL(19,2)) AS t2,
          CAST(COALESCE((SELECT SUM(a.amount) FROM all_pay a WHERE DATE_TRUNC('month', a.doc_date) = c.month_start), 0)
               AS DECIMAL(19,2)) AS cash
        FROM bt_cutoffs c, month m WHERE c.cutoff IS NOT NULL
      )
    ) WHERE test
  )

-- block cutoffs
  SELECT CAST(g AS DATE) AS month_start, CAST(LAST_DAY(g) AS DATE) AS month_end,
    (SELECT MIN(b.day) FROM business b WHERE b.business_day_of_month = 4
       AND DATE_TRUNC('month', b.day) = CAST(g AS DATE)) AS cutoff,
    CAST(g AS DATE) = m.ms AS is_target
  FROM month m, generate_series(CAST(m.ms - INTERVAL 24 MONTH AS TIMESTAMP), CAST(m.ms AS TIMESTAMP),
                                INTERVAL 1 MONTH) t(g)

-- block port_rows
  SELECT c.month_start, c.month_end, c.cutoff, f.company, f.customer_id, f.fiscal_year, f.doc_id,
    f.line_no, f.amount, f.due_date, f.paid_date, hc.region, hc.channel, hc.status, hk.analyst_name
  FROM facts f
  JOIN cutoffs c ON c.cutoff IS NOT NULL AND f.doc_date < c.month_start AND f.due_date IS NOT NULL
       AND (f.clearing_date IS NULL OR f.clearing_date >= c.cutoff)
  JOIN commercial_hist hc ON hc.customer_id = f.customer_id AND c.cutoff >= hc.valid_from
       AND (hc.valid_to IS NULL OR c.cutoff <= hc.valid_to)
  LEFT JOIN credit_hist hk ON hk.customer_id = f.customer_id AND c.cutoff >= hk.valid_from
       AND (hk.valid_to IS NULL OR c.cutoff <= hk.valid_to)
  WHERE hc.channel IN ('10', '40', '60') AND hc.status <> 'OUT_OF_SCOPE'

-- block collectors
  SELECT collector_key, collection_type,
    collection_type NOT IN ('UNASSIGNED', 'EXTRAJUDICIAL', 'INACTIVE') AS is_collectable,
    collection_type = 'MANAGED' AND NOT starts_with(collector_key, 'MESA DE')
      AND NOT contains(collector_key, 'CUENTAS CLAVE') AS is_person,
    analyst_id, FALSE AS is_reviewed
  FROM (
    SELECT collector_key, MAX(analyst_id) AS analyst_id,
      CASE WHEN collector_key = '(UNASSIGNED)' OR starts_with(collector_key, 'POR ASIGNAR') THEN 'UNASSIGNED'
           WHEN contains(collector_key, 'GESTION EXTERNA') OR collector_key = 'VENDEDOR RUTA DOSCIENTOS'
             THEN 'EXTRAJUDICIAL'
           WHEN contains(collector_key, 'JURIDICO') THEN 'LEGAL'
           WHEN contains(collector_key, 'INACTIVOS') THEN 'INACTIVE' ELSE 'MANAGED' END AS collection_type
    FROM (SELECT COALESCE(NULLIF(UPPER(TRIM(analyst_name)), ''), '(UNASSIGNED)') AS collector_key, analyst_id
          FROM credit_hist)
    GROUP BY collector_key
  )

-- block portfolio
  SELECT r.month_start, r.company, r.customer_id, r.fiscal_year, r.doc_id, r.line_no, r.amount,
    CASE WHEN DATEDIFF('day', r.due_date, r.cutoff) < 0 AND r.due_date <= r.month_end THEN 'A1'
         WHEN DATEDIFF('day', r.due_date, r.cutoff) < 0 THEN 'A2'
         WHEN DATEDIFF('day', r.due_date, r.cutoff) <= 30 THEN 'B'
         WHEN DATEDIFF('day', r.due_date, r.cutoff) <= 60 THEN 'C'
         WHEN DATEDIFF('day', r.due_date, r.cutoff) <= 90 THEN 'D'
         WHEN DATEDIFF('day', r.due_date, r.cutoff) <= 180 THEN 'E'
         WHEN DATEDIFF('day', r.due_date, r.cutoff) <= 365 THEN 'F' ELSE 'G' END AS bucket,
    co.collector_key, co.collection_type, r.region, r.channel, r.status,
    CAST(CASE WHEN r.paid_date >= r.cutoff AND r.paid_date <= r.month_end THEN r.amount ELSE 0 END
         AS DECIMAL(15,2)) AS collected, r.cutoff
  FROM port_rows r
  JOIN collectors co ON co.collector_key = COALESCE(NULLIF(UPPER(TRIM(r.analyst_name)), ''), '(UNASSIGNED)')

-- block calib
  SELECT p.* FROM portfolio p, month m WHERE p.month_start <> m.ms

-- block rates
  SELECT b.bucket, t.collection_type, COALESCE(c.n, 0) AS n,
    CASE WHEN COALESCE(c.n, 0) >= 500 THEN c.cell_rate ELSE b.bucket_rate END AS rate,
    CASE WHEN COALESCE(c.n, 0) >= 500 THEN 'SEGMENT' ELSE 'BUCKET' END AS origin
  FROM (SELECT bucket, CASE WHEN SUM(amount) <> 0 THEN CAST(SUM(collected) AS DOUBLE) / CAST(SUM(amount) AS DOUBLE) END
          AS bucket_rate FROM calib GROUP BY bucket) b
  CROSS JOIN (SELECT DISTINCT collection_type FROM collectors) t
  LEFT JOIN (SELECT bucket, collection_type, COUNT(*) AS n,
               CASE WHEN SUM(amount) <> 0 THEN CAST(SUM(collected) AS DOUBLE) / CAST(SUM(amount) AS DOUBLE) END
                 AS cell_rate
             FROM calib GROUP BY bucket, collection_type) c
    ON c.bucket = b.bucket AND c.collection_type = t.collection_type

-- block segments
  SELECT g.month_start, g.cutoff, g.bucket, g.collector_key, g.collection_type, g.region_key, g.channel,
    g.status, g.portfolio, r.rate, r.origin AS rate_origin, CAST(g.portfolio AS DOUBLE) * r.rate AS expected
  FROM (
    SELECT p.month_start, p.cutoff, p.bucket, p.collector_key, p.collection_type,
      COALESCE(NULLIF(UPPER(TRIM(p.region)), ''), '(NO REGION)') AS region_key, p.channel, p.status,
      CAST(SUM(p.amount) AS DECIMAL(19,2)) AS portfolio
    FROM portfolio p, month m WHERE p.month_start = m.ms GROUP BY ALL
  ) g JOIN rates r ON r.bucket = g.bucket AND r.collection_type = g.collection_type

-- block daily_cash
  SELECT p.doc_date AS day, CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(19,2)) AS amount,
    COUNT(*) AS payments, COUNT(DISTINCT p.customer_id) AS customers
  FROM (SELECT * FROM payments UNION ALL SELECT * FROM open_pay) p
  JOIN commercial_hist h ON h.customer_id = p.customer_id AND p.doc_date >= h.valid_from
       AND (h.valid_to IS NULL OR p.doc_date <= h.valid_to)
  WHERE p.doc_date IS NOT NULL AND h.channel IN ('10', '40', '60') AND h.status <> 'OUT_OF_SCOPE'
  GROUP BY p.doc_date

-- block kfac
  SELECT month_start, t1, t2, cash,
    CAST(ROUND(SUM(CAST(cash AS DOUBLE) - t1 - CAST(t2 AS DOUBLE)) OVER () / NULLIF(SUM(t1) OVER (), 0), 6)
         AS DECIMAL(12,6)) AS k
  FROM (
    SELECT c.month_start,
      COALESCE((SELECT SUM(CAST(p.amount AS DOUBLE) * r.rate) FROM calib p JOIN rates r
                ON r.bucket = p.bucket AND r.collection_type = p.collection_type
                WHERE p.month_start = c.month_start), 0.0) AS t1,
      CAST(COALESCE((SELECT SUM(d.amount) FROM daily_cash d WHERE d.day >= c.month_start AND d.day < c.cutoff), 0)
           AS DECIMAL(19,2)) AS t2,
      CAST(COALESCE((SELECT SUM(d.amount) FROM daily_cash d WHERE DATE_TRUNC('month', d.day) = c.month_start), 0)
           AS DECIMAL(19,2)) AS cash
    FROM cutoffs c WHERE NOT c.is_target
  )

-- block profile
  SELECT slot, AVG(share) AS weight FROM (
    SELECT CASE WHEN NOT b.is_business_day THEN NULL
         WHEN b.business_day_of_month <= 3 THEN 'I0' || CAST(b.business_day_of_month AS VARCHAR)
         WHEN b.business_days_in_month - b.business_day_of_month + 1 <= 8
           THEN 'F0' || CAST(b.business_days_in_month - b.business_day_of_month + 1 AS VARCHAR)
         ELSE 'M' || ['LU', 'MA', 'MI', 'JU', 'VI'][DAYOFWEEK(b.day)] END AS slot,
      CAST(COALESCE(d.amount, 0) AS DOUBLE) / SUM(CAST(COALESCE(d.amount, 0) AS DOUBLE))
        OVER (PARTITION BY DATE_TRUNC('month', b.day)) AS share,
      SUM(CAST(COALESCE(d.amount, 0) AS DOUBLE)) OVER (PARTITION BY DATE_TRUNC('month', b.day)) AS total
    FROM business b JOIN cutoffs c ON c.month_start = DATE_TRUNC('month', b.day) AND NOT c.is_target
    LEFT JOIN daily_cash d ON d.day = b.day
    WHERE b.is_business_day
  ) WHERE total <> 0 GROUP BY slot

-- block daily_plan
  SELECT b.day, b.is_business_day, CASE WHEN NOT b.is_business_day THEN NULL
         WHEN b.business_day_of_month <= 3 THEN 'I0' || CAST(b.business_day_of_month AS VARCHAR)
         WHEN b.business_days_in_month - b.business_day_of_month + 1 <= 8
           THEN 'F0' || CAST(b.business_days_in_month - b.business_day_of_month + 1 AS VARCHAR)
         ELSE 'M' || ['LU', 'MA', 'MI', 'JU', 'VI'][DAYOFWEEK(b.day)] END AS slot,
    CASE WHEN b.day >= c.cutoff THEN 'FORECAST' ELSE 'OBSERVED' END AS origin,
    CAST(COALESCE(d.amount, 0) AS DOUBLE) AS cash, w.weight, c.cutoff
  FROM business b JOIN cutoffs c ON c.is_target AND DATE_TRUNC('month', b.day) = c.month_start
  LEFT JOIN daily_cash d ON d.day = b.day
  LEFT JOIN profile w ON w.slot = CASE WHEN NOT b.is_business_day THEN NULL
         WHEN b.business_day_of_month <= 3 THEN 'I0' || CAST(b.business_day_of_month AS VARCHAR)
         WHEN b.business_days_in_month - b.business_day_of_month + 1 <= 8
           THEN 'F0' || CAST(b.business_days_in_month - b.business_day_of_month + 1 AS VARCHAR)
         ELSE 'M' || ['LU', 'MA', 'MI', 'JU', 'VI'][DAYOFWEEK(b.day)] END

-- block month_pay
  SELECT p.* FROM all_pay p, month m WHERE p.doc_date BETWEEN m.ms AND m.me

-- block latest_raw
  SELECT * FROM cleared_lines WHERE TRIM(MANDT) = '310'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY MANDT, BUKRS, KUNNR, GJAHR, BELNR, BUZEI ORDER BY EXTRACTED_AT DESC) = 1

-- block settled
  SELECT f.*, m.ms, m.me,
    CASE WHEN f.doc_date >= m.ms THEN 'ISSUED_IN_MONTH' WHEN f.timing = 'DUE_IN_MONTH' THEN 'DUE_IN_MONTH'
         WHEN f.timing = 'EARLY' THEN 'EARLY' ELSE 'OVERDUE' END AS slice_t,
    CASE WHEN f.doc_date >= m.ms THEN 'ISSUED_IN_MONTH' WHEN f.due_date BETWEEN m.ms AND m.me THEN 'DUE_IN_MONTH'
         WHEN f.due_date > m.me THEN 'EARLY' ELSE 'OVERDUE' END AS slice_d
  FROM facts f, month m WHERE f.paid_date BETWEEN m.ms AND m.me

-- block d
  SELECT * FROM cleared
  WHERE doc_type = 'DZ' AND (text = 'Depósito identificado auto' OR starts_with(text, 'REFB'))
    AND side IS NOT NULL AND side <> 'S' AND amount > 0
