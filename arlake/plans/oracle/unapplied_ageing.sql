-- Unapplied payments by reason and age since document date.
SELECT u.reason,
  CASE WHEN p.doc_date IS NULL THEN 'NO_DATE' WHEN DATEDIFF('day', p.doc_date, a.as_of) <= 7 THEN '0-7 d'
       WHEN DATEDIFF('day', p.doc_date, a.as_of) <= 30 THEN '8-30 d'
       WHEN DATEDIFF('day', p.doc_date, a.as_of) <= 90 THEN '31-90 d' ELSE '+90 d' END AS age_band,
  COUNT(*) AS payments, CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(19,2)) AS amount, MIN(p.doc_date) AS oldest_doc_date
FROM unapplied u JOIN all_pay p ON p.company = u.company AND p.customer_id = u.customer_id
  AND p.fiscal_year = u.fiscal_year AND p.doc_id = u.doc_id AND p.line_no = u.line_no, as_of a
GROUP BY 1, 2
