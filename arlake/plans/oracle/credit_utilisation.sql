-- Sum of balances over sum of limits per risk class.
WITH snap AS (
  SELECT o.customer_id, SUM(CASE WHEN o.side = 'H' THEN -o.amount ELSE o.amount END) AS balance,
         MAX(a.as_of) AS as_of
  FROM open_items o, as_of a WHERE o.doc_type <> 'SA' GROUP BY o.customer_id
)
SELECT h.risk_class, COUNT(*) AS customers, CAST(COALESCE(SUM(s.balance), 0) AS DECIMAL(19,2)) AS balance,
  CAST(COALESCE(SUM(h.credit_limit), 0) AS DECIMAL(19,2)) AS credit_limit,
  CASE WHEN SUM(h.credit_limit) <> 0 THEN CAST(SUM(s.balance) AS DOUBLE) / CAST(SUM(h.credit_limit) AS DOUBLE) END
    AS utilisation
FROM snap s JOIN credit_hist h ON h.customer_id = s.customer_id AND s.as_of >= h.valid_from
     AND (h.valid_to IS NULL OR s.as_of <= h.valid_to)
GROUP BY h.risk_class
