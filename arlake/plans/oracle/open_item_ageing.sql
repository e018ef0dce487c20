-- Open-line detail with ageing band for in-scope customers with a tax id.
WITH o AS (
  SELECT o.*, t.customer_type, a.as_of,
    CASE WHEN o.due_date < a.as_of THEN CAST(DATEDIFF('day', o.due_date, a.as_of) AS INTEGER) END AS d
  FROM open_items o JOIN customer_types t ON t.customer_id = o.customer_id, as_of a
  WHERE o.doc_type <> 'SA' AND t.customer_type <> 'NO_TAX_ID'
)
SELECT o.company, o.customer_id, o.fiscal_year, o.doc_id, o.line_no, o.doc_type, o.doc_date, o.due_date,
  o.side, o.amount, CAST(CASE WHEN o.side = 'H' THEN -o.amount ELSE o.amount END AS DECIMAL(15,2)) AS signed_amount,
  o.d AS days_overdue,
  CASE WHEN o.d IS NULL THEN 'NOT_DUE' WHEN o.d <= 16 THEN 'GRACE_1_16' WHEN o.d <= 31 THEN 'OVERDUE_17_31'
       WHEN o.d <= 180 THEN 'OVERDUE_32_180' ELSE 'OVERDUE_181_PLUS' END AS band,
  o.customer_type, hc.channel, hc.status, hc.version_key AS commercial_key, hk.version_key AS credit_key
FROM o
JOIN commercial_hist hc ON hc.customer_id = o.customer_id AND o.as_of >= hc.valid_from
     AND (hc.valid_to IS NULL OR o.as_of <= hc.valid_to)
LEFT JOIN credit_hist hk ON hk.customer_id = o.customer_id AND o.as_of >= hk.valid_from
     AND (hk.valid_to IS NULL OR o.as_of <= hk.valid_to)
WHERE hc.channel IN ('10', '40', '60') AND hc.status <> 'OUT_OF_SCOPE'
