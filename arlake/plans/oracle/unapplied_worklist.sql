-- Each unapplied payment of the report month with customer name and reason.
SELECT u.company, u.customer_id, u.fiscal_year, u.doc_id, u.line_no, c.name, p.doc_date, p.amount,
       u.clearing_doc, u.reason
FROM unapplied u JOIN month_pay p ON p.company = u.company AND p.customer_id = u.customer_id
  AND p.fiscal_year = u.fiscal_year AND p.doc_id = u.doc_id AND p.line_no = u.line_no
LEFT JOIN customers c ON c.customer_id = u.customer_id
