-- Monthly cash by channel of the commercial version on the document date.
SELECT CAST(DATE_TRUNC('month', p.doc_date) AS DATE) AS month, h.channel AS member, COUNT(*) AS payments,
  CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(19,2)) AS amount
FROM all_pay p LEFT JOIN commercial_hist h ON h.customer_id = p.customer_id AND p.doc_date >= h.valid_from
     AND (h.valid_to IS NULL OR p.doc_date <= h.valid_to)
WHERE p.doc_date IS NOT NULL GROUP BY 1, 2
