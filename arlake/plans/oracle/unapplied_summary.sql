-- Count and amount of the report month's unapplied payments per reason.
SELECT u.reason, COUNT(*) AS payments, CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(19,2)) AS amount
FROM unapplied u JOIN month_pay p ON p.company = u.company AND p.customer_id = u.customer_id
  AND p.fiscal_year = u.fiscal_year AND p.doc_id = u.doc_id AND p.line_no = u.line_no
GROUP BY u.reason
