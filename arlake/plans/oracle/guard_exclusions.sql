-- Payment documents kept out of second-hop linking by the guard.
SELECT p.doc_id, MIN(p.clearing_doc) AS child_doc, ARG_MIN(h.payments_in, p.clearing_doc) AS payments_in
FROM payments p JOIN (SELECT DISTINCT child_doc, payments_in FROM hops WHERE payments_in > 1) h
  ON h.child_doc = p.clearing_doc
WHERE p.posting_key IN ('11', '15')
  AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.clearing_doc = p.clearing_doc
                  AND i.clearing_year = p.clearing_year)
GROUP BY p.doc_id
