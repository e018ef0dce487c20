-- Credit payment lines with deposit text or bank reference, minus self-cancelling pairs.
SELECT company, customer_id, fiscal_year, doc_id, line_no, doc_date, posting_date,
       clearing_date, clearing_doc, clearing_year, amount
FROM d
WHERE NOT COALESCE(clearing_doc = doc_id AND EXISTS (
  SELECT 1 FROM cleared x
  WHERE x.doc_type = 'DZ' AND x.side = 'S' AND x.company = d.company
    AND x.customer_id = d.customer_id AND x.fiscal_year = d.fiscal_year
    AND x.doc_id = d.doc_id AND x.line_no <> d.line_no AND x.amount = d.amount), FALSE)
