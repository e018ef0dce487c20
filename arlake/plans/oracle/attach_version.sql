-- Commercial version valid on each ledger line's posting date.
SELECT l.company, l.customer_id, l.fiscal_year, l.doc_id, l.line_no, l.is_open, h.version_key
FROM (SELECT *, FALSE AS is_open FROM cleared UNION ALL SELECT *, TRUE FROM open_items) l
LEFT JOIN commercial_hist h ON h.customer_id = l.customer_id AND l.posting_date >= h.valid_from
     AND (h.valid_to IS NULL OR l.posting_date <= h.valid_to)
