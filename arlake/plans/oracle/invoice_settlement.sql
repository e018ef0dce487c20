-- How each cleared invoice was settled, and the date from which to count its days to pay.
WITH marked AS (
  SELECT f.*,
    EXISTS (SELECT 1 FROM bridge b WHERE b.inv_year = f.fiscal_year AND b.inv_doc = f.doc_id AND b.inv_line = f.line_no) AS cash,
    EXISTS (SELECT 1 FROM cleared c WHERE c.clearing_doc = f.clearing_doc AND c.clearing_year = f.clearing_year AND c.side = 'H' AND c.doc_type <> 'DZ'
      AND NOT EXISTS (SELECT 1 FROM open_items o WHERE o.company = c.company AND o.customer_id = c.customer_id
                      AND o.fiscal_year = c.fiscal_year AND o.doc_id = c.doc_id AND o.line_no = c.line_no)) AS credit
  FROM facts f WHERE f.is_cleared
)
SELECT company, customer_id, fiscal_year, doc_id, line_no, amount,
  CASE WHEN cash AND credit THEN 'MIXTA' WHEN cash THEN 'EFECTIVO' WHEN credit THEN 'CREDITO' END AS settlement_form,
  COALESCE(paid_date, clearing_date) AS settled_date, paid_date IS NOT NULL AS is_reliable,
  DATEDIFF('day', due_date, COALESCE(paid_date, clearing_date)) AS days_late
FROM marked
