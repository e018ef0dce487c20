-- Conservation and partition checks of payment application.
WITH f AS (
  SELECT p.amount,
    EXISTS (SELECT 1 FROM bridge b WHERE b.company = p.company AND b.pay_year = p.fiscal_year
            AND b.pay_doc = p.doc_id AND b.pay_line = p.line_no) AS lk,
    EXISTS (SELECT 1 FROM unapplied u WHERE u.reason <> 'PENDING' AND u.company = p.company
            AND u.customer_id = p.customer_id AND u.fiscal_year = p.fiscal_year
            AND u.doc_id = p.doc_id AND u.line_no = p.line_no) AS un,
    EXISTS (SELECT 1 FROM unapplied u WHERE u.reason = 'UNEXPLAINED' AND u.company = p.company
            AND u.customer_id = p.customer_id AND u.fiscal_year = p.fiscal_year
            AND u.doc_id = p.doc_id AND u.line_no = p.line_no) AS ux
  FROM payments p
)
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(19,2)) AS total_amount,
  CAST(COALESCE(SUM(CASE WHEN lk THEN amount END), 0) AS DECIMAL(19,2)) AS linked_amount,
  CAST(COALESCE(SUM(CASE WHEN un THEN amount END), 0) AS DECIMAL(19,2)) AS unapplied_amount,
  COUNT(CASE WHEN lk AND un THEN 1 END) AS in_both, COUNT(CASE WHEN NOT lk AND NOT un THEN 1 END) AS in_neither,
  COUNT(CASE WHEN ux THEN 1 END) AS unexplained
FROM f
