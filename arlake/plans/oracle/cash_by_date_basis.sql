-- The report month's payment count and amount by document, clearing and posting date.
WITH basis AS (
SELECT * FROM (VALUES ('DOC_DATE'), ('CLEARING_DATE'), ('POSTING_DATE')) t(basis)
)
SELECT b.basis,
  (SELECT COUNT(*) FROM all_pay p, month m WHERE CASE b.basis WHEN 'DOC_DATE' THEN p.doc_date
     WHEN 'CLEARING_DATE' THEN p.clearing_date ELSE p.posting_date END BETWEEN m.ms AND m.me) AS payments,
  CAST((SELECT COALESCE(SUM(p.amount), 0) FROM all_pay p, month m WHERE CASE b.basis WHEN 'DOC_DATE'
     THEN p.doc_date WHEN 'CLEARING_DATE' THEN p.clearing_date ELSE p.posting_date END
     BETWEEN m.ms AND m.me) AS DECIMAL(19,2)) AS amount
FROM basis b
