-- Per clearing year: cleared payments, total cash and the part linked to invoices.
SELECT p.clearing_year, COUNT(*) AS payments, CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(19,2)) AS total,
  CAST(COALESCE(SUM(CASE WHEN EXISTS (SELECT 1 FROM bridge b WHERE b.company = p.company
     AND b.pay_year = p.fiscal_year AND b.pay_doc = p.doc_id AND b.pay_line = p.line_no)
     THEN p.amount END), 0) AS DECIMAL(19,2)) AS linked
FROM payments p GROUP BY p.clearing_year
