-- Constraint checks: duplicate keys, orphan links, history rules.
WITH allp AS (
SELECT * FROM payments UNION ALL SELECT * FROM open_pay
)
SELECT 'payments' AS "table", 'DUPLICATE_KEY' AS rule, (SELECT COUNT(*) FROM (SELECT 1 FROM allp
  GROUP BY company, customer_id, fiscal_year, doc_id, line_no HAVING COUNT(*) > 1)) AS violations
UNION ALL SELECT 'invoices', 'DUPLICATE_KEY', (SELECT COUNT(*) FROM (SELECT 1 FROM invoices
  GROUP BY company, customer_id, fiscal_year, doc_id, line_no HAVING COUNT(*) > 1))
UNION ALL SELECT 'bridge', 'DUPLICATE_KEY', (SELECT COUNT(*) FROM (SELECT 1 FROM bridge
  GROUP BY company, pay_year, pay_doc, pay_line, inv_year, inv_doc, inv_line HAVING COUNT(*) > 1))
UNION ALL SELECT 'bridge', 'ORPHAN_PAYMENT', (SELECT COUNT(*) FROM bridge b WHERE NOT EXISTS (
  SELECT 1 FROM allp p WHERE p.company = b.company AND p.fiscal_year = b.pay_year
    AND p.doc_id = b.pay_doc AND p.line_no = b.pay_line))
UNION ALL SELECT 'bridge', 'ORPHAN_INVOICE', (SELECT COUNT(*) FROM bridge b WHERE NOT EXISTS (
  SELECT 1 FROM invoices i WHERE i.fiscal_year = b.inv_year AND i.doc_id = b.inv_doc
    AND i.line_no = b.inv_line))
UNION ALL SELECT 'commercial_history', 'NULL_REQUIRED', (SELECT COUNT(*) FROM commercial_hist
  WHERE customer_id IS NULL OR valid_from IS NULL)
UNION ALL SELECT 'commercial_history', 'SEVERAL_CURRENT', (SELECT COUNT(*) FROM (SELECT 1
  FROM commercial_hist WHERE valid_to IS NULL GROUP BY customer_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'commercial_history', 'OVERLAP', (SELECT COUNT(DISTINCT a.customer_id)
  FROM commercial_hist a JOIN commercial_hist b ON a.customer_id = b.customer_id
   AND a.version_key <> b.version_key AND a.valid_from <= COALESCE(b.valid_to, DATE '9999-12-31')
   AND b.valid_from <= COALESCE(a.valid_to, DATE '9999-12-31'))
