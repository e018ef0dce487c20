-- The 100 largest invoices of the OVERDUE date slice paid in the report month.
WITH t AS (
  SELECT * FROM settled WHERE slice_d = 'OVERDUE'
  ORDER BY amount DESC, company, fiscal_year, doc_id, line_no LIMIT 100
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY amount DESC, company, fiscal_year, doc_id, line_no) AS INTEGER) AS rank,
  t.company, t.customer_id, t.fiscal_year, t.doc_id, t.line_no, t.amount, t.doc_date, t.due_date,
  t.paid_date, c.name
FROM t LEFT JOIN customers c ON c.customer_id = t.customer_id
