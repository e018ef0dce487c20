-- Cleared lines without those open again today.
SELECT c.* FROM cleared c
WHERE NOT EXISTS (SELECT 1 FROM open_items o
  WHERE o.company = c.company AND o.customer_id = c.customer_id
    AND o.fiscal_year = c.fiscal_year AND o.doc_id = c.doc_id AND o.line_no = c.line_no)
