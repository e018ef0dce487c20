-- Open lines that are not invoices, for in-scope customers.
SELECT o.company, o.customer_id, o.fiscal_year, o.doc_id, o.line_no, o.doc_type, o.posting_key, o.doc_date,
  CAST(CASE WHEN o.side = 'H' THEN -o.amount ELSE o.amount END AS DECIMAL(15,2)) AS signed_amount,
  CASE WHEN o.doc_type = 'DZ' THEN 'DEPOSIT' WHEN starts_with(o.doc_type, 'C') THEN 'CREDIT_NOTE'
       WHEN o.doc_type IN ('SA', 'AB') THEN 'ADJUSTMENT' ELSE 'OTHER' END AS credit_type,
  h.channel, h.status
FROM open_items o CROSS JOIN as_of a
LEFT JOIN commercial_hist h ON h.customer_id = o.customer_id AND a.as_of >= h.valid_from
     AND (h.valid_to IS NULL OR a.as_of <= h.valid_to)
WHERE NOT COALESCE(o.side = 'S' AND (starts_with(o.doc_type, 'F') OR o.doc_type = 'D1'), FALSE)
  AND EXISTS (SELECT 1 FROM scope s WHERE s.customer_id = o.customer_id)
