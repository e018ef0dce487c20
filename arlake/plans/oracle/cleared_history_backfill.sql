-- Cleansed cleared items, reopened lines evicted, from 2022-01-01 to the daily window.
SELECT c.* FROM cleared c, month m
WHERE c.clearing_date >= DATE '2022-01-01' AND c.clearing_date < m.ms
  AND NOT EXISTS (SELECT 1 FROM open_items o WHERE o.company = c.company AND o.customer_id = c.customer_id
                  AND o.fiscal_year = c.fiscal_year AND o.doc_id = c.doc_id AND o.line_no = c.line_no)
