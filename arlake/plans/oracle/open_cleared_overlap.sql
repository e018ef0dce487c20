-- Line keys both open and cleared, with the cleared copy's clearing.
SELECT c.company, c.customer_id, c.fiscal_year, c.doc_id, c.line_no, c.clearing_date, c.clearing_doc
FROM cleared c
WHERE EXISTS (SELECT 1 FROM open_items o
  WHERE o.company = c.company AND o.customer_id = c.customer_id
    AND o.fiscal_year = c.fiscal_year AND o.doc_id = c.doc_id AND o.line_no = c.line_no)
