-- One row for each customer, every figure looked up by itself.
WITH y AS (SELECT as_of AS day, CAST(as_of - INTERVAL 12 MONTH AS DATE) AS since FROM as_of),
owed AS (
  SELECT o.customer_id, SUM(CASE WHEN o.side = 'H' THEN -o.amount ELSE o.amount END) AS balance,
    SUM(CASE WHEN o.side = 'H' THEN -o.amount ELSE o.amount END) FILTER (DATEDIFF('day', o.due_date, y.day) >= 17) AS overdue
  FROM open_items o, y WHERE o.doc_type <> 'SA' GROUP BY o.customer_id
),
cash AS (
  SELECT p.customer_id, MAX(p.doc_date) FILTER (p.doc_date < y.day AND p.amount > 0) AS last_payment,
    SUM(p.amount) FILTER (p.doc_date >= y.since AND p.doc_date < y.day) AS cash,
    SUM(p.amount) FILTER (EXISTS (SELECT 1 FROM unapplied u WHERE u.company = p.company AND u.customer_id = p.customer_id
      AND u.fiscal_year = p.fiscal_year AND u.doc_id = p.doc_id AND u.line_no = p.line_no)) AS unapplied
  FROM all_pay p, y GROUP BY p.customer_id
),
paid_invoices AS (
  SELECT f.customer_id, SUM(CAST(f.amount AS DOUBLE)) AS total, SUM(f.days_late * CAST(f.amount AS DOUBLE)) AS late,
    COALESCE(SUM(CAST(f.amount AS DOUBLE)) FILTER (f.days_late <= 0), 0) AS on_time
  FROM facts f, y WHERE f.due_date IS NOT NULL AND f.paid_date >= y.since AND f.paid_date < y.day GROUP BY f.customer_id
)
SELECT t.customer_id, t.name, t.customer_type, r.channel, r.status, CAST(COALESCE(o.balance, 0) AS DECIMAL(19,2)) AS balance,
  CAST(COALESCE(o.overdue, 0) AS DECIMAL(19,2)) AS overdue, k.credit_limit,
  CAST(COALESCE(o.balance, 0) AS DOUBLE) / NULLIF(CAST(k.credit_limit AS DOUBLE), 0) AS utilisation, c.last_payment,
  CAST(COALESCE(c.cash, 0) AS DECIMAL(19,2)) AS cash, CAST(COALESCE(c.unapplied, 0) AS DECIMAL(19,2)) AS unapplied,
  i.late / NULLIF(i.total, 0) AS weighted_days, i.on_time / NULLIF(i.total, 0) AS on_time_share
FROM customer_types t LEFT JOIN representative r ON r.customer_id = t.customer_id LEFT JOIN owed o ON o.customer_id = t.customer_id
LEFT JOIN credit_profile k ON k.customer_id = t.customer_id LEFT JOIN cash c ON c.customer_id = t.customer_id
LEFT JOIN paid_invoices i ON i.customer_id = t.customer_id
