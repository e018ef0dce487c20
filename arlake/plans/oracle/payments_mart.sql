-- Payments of the last 36 months plus all open, with conformed keys and applied status.
WITH p AS (
SELECT *, FALSE AS is_open FROM payments UNION ALL SELECT *, TRUE FROM open_pay
)
SELECT p.company, p.customer_id, p.fiscal_year, p.doc_id, p.line_no, p.doc_date, p.clearing_date, p.amount,
  COALESCE(NULLIF(TRIM(h.channel), ''), '(NO CHANNEL)') AS channel_key,
  COALESCE(NULLIF(UPPER(TRIM(h.region)), ''), '(NO REGION)') AS region_key,
  COALESCE(NULLIF(UPPER(TRIM(k.analyst_name)), ''), '(UNASSIGNED)') AS collector_key,
  COALESCE(h.status, '(NO DATA)') AS status,
  CASE WHEN p.gl_account IS NULL THEN 'NO_CASH_ACCOUNT'
       WHEN starts_with(p.gl_account, '10201') OR starts_with(p.gl_account, '10202')
            OR starts_with(p.gl_account, '10203') THEN 'BANK'
       WHEN starts_with(p.gl_account, '10211') THEN 'PAYMENT_GATEWAY' ELSE 'OTHER' END AS account_type,
  u.reason IS NULL AS is_applied, COALESCE(u.reason, 'APPLIED') AS reason, p.is_open,
  CASE WHEN p.is_open THEN CAST(DATEDIFF('day', p.doc_date, a.as_of) AS INTEGER) END AS days_pending,
  CASE WHEN NOT p.is_open OR p.doc_date IS NULL THEN NULL
       WHEN DATEDIFF('day', p.doc_date, a.as_of) <= 7 THEN '0-7 d'
       WHEN DATEDIFF('day', p.doc_date, a.as_of) <= 30 THEN '8-30 d'
       WHEN DATEDIFF('day', p.doc_date, a.as_of) <= 90 THEN '31-90 d' ELSE '+90 d' END AS pending_band
FROM p CROSS JOIN as_of a
LEFT JOIN commercial_hist h ON h.version_key = p.commercial_key
LEFT JOIN credit_hist k ON k.version_key = p.credit_key
LEFT JOIN unapplied u ON u.company = p.company AND u.customer_id = p.customer_id
  AND u.fiscal_year = p.fiscal_year AND u.doc_id = p.doc_id AND u.line_no = p.line_no
WHERE p.doc_date >= CAST(DATE_TRUNC('month', a.as_of) - INTERVAL 36 MONTH AS DATE) OR p.is_open
