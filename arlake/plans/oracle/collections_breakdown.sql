-- Ten-line bridge from invoices settled in the report month to its cash.
WITH v AS (
  SELECT
    (SELECT COALESCE(SUM(amount), 0) FROM settled WHERE slice_t = 'DUE_IN_MONTH') AS r1,
    (SELECT COALESCE(SUM(amount), 0) FROM settled WHERE slice_t = 'ISSUED_IN_MONTH') AS r2,
    (SELECT COALESCE(SUM(amount), 0) FROM settled WHERE slice_t = 'EARLY') AS r3,
    (SELECT COALESCE(SUM(amount), 0) FROM settled WHERE slice_t = 'OVERDUE') AS r4,
    (SELECT COALESCE(SUM(amount), 0) FROM settled) AS r5,
    (SELECT COALESCE(SUM(p.amount), 0) FROM month_pay p WHERE EXISTS (SELECT 1 FROM unapplied u
       WHERE p.company = u.company AND p.customer_id = u.customer_id AND p.fiscal_year = u.fiscal_year
         AND p.doc_id = u.doc_id AND p.line_no = u.line_no)) AS r6,
    (SELECT COALESCE(SUM(amount), 0) FROM month_pay) AS r8,
    (SELECT COALESCE(SUM(p.amount), 0) FROM all_pay p, month m WHERE p.clearing_date BETWEEN m.ms AND m.me) AS r9,
    (SELECT COALESCE(SUM(p.amount), 0) FROM all_pay p, month m WHERE p.posting_date BETWEEN m.ms AND m.me) AS r10
),
rows AS (
  SELECT 1 AS "row", 'DUE_IN_MONTH' AS concept, r1 AS amount, r5 AS total FROM v UNION ALL
  SELECT 2, 'ISSUED_IN_MONTH', r2, r5 FROM v UNION ALL SELECT 3, 'EARLY', r3, r5 FROM v UNION ALL
  SELECT 4, 'OVERDUE', r4, r5 FROM v UNION ALL SELECT 5, 'INVOICES_SETTLED', r5, r5 FROM v UNION ALL
  SELECT 6, 'UNAPPLIED_CASH', r6, r5 FROM v UNION ALL SELECT 7, 'RESIDUAL', r8 - r5 - r6, r5 FROM v UNION ALL
  SELECT 8, 'CASH_BY_DOC_DATE', r8, r5 FROM v UNION ALL SELECT 9, 'CASH_BY_CLEARING_DATE', r9, r5 FROM v UNION ALL
  SELECT 10, 'CASH_BY_POSTING_DATE', r10, r5 FROM v
)
SELECT CAST("row" AS INTEGER) AS "row", concept, CAST(amount AS DECIMAL(19,2)) AS amount,
  CASE WHEN "row" <= 4 THEN CASE WHEN total <> 0 THEN 100.0 * CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) END
       WHEN "row" = 5 THEN 100.0 END AS pct
FROM rows
