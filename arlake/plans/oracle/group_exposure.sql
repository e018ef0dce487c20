-- Balance, limit and utilisation of each customer's whole group of related accounts.
SELECT * FROM (
WITH RECURSIVE links AS (
  SELECT customer_id AS a, 'tax ' || tax_id AS b FROM customers
  WHERE tax_id IS NOT NULL AND tax_id NOT IN ('GEN010101000', 'GEX010101000')
  UNION ALL SELECT customer_id, parent_id FROM credit WHERE parent_id IS NOT NULL
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
  SELECT customer_id AS start, customer_id AS node FROM customers
  UNION SELECT r.start, l.b FROM reached r JOIN both_ways l ON l.a = r.node
),
members AS (
  SELECT r.start AS customer_id, MIN(c.customer_id) AS group_id
  FROM reached r JOIN customers c ON c.customer_id = r.node GROUP BY r.start
),
balances AS (
  SELECT o.customer_id, SUM(CASE WHEN o.side = 'H' THEN -o.amount ELSE o.amount END) AS balance,
    SUM(CASE WHEN DATEDIFF('day', o.due_date, a.as_of) >= 17 THEN CASE WHEN o.side = 'H' THEN -o.amount ELSE o.amount END END) AS overdue
  FROM open_items o, as_of a WHERE o.doc_type <> 'SA' GROUP BY o.customer_id
),
totals AS (
  SELECT m.group_id, COUNT(*) AS customers, CAST(COALESCE(SUM(b.balance), 0) AS DECIMAL(19,2)) AS balance,
    CAST(COALESCE(SUM(b.overdue), 0) AS DECIMAL(19,2)) AS overdue, CAST(COALESCE(SUM(k.credit_limit), 0) AS DECIMAL(19,2)) AS credit_limit
  FROM members m LEFT JOIN balances b ON b.customer_id = m.customer_id LEFT JOIN credit k ON k.customer_id = m.customer_id
  GROUP BY m.group_id
)
SELECT m.customer_id, t.*, CAST(t.balance AS DOUBLE) / NULLIF(CAST(t.credit_limit AS DOUBLE), 0) AS utilisation
FROM members m JOIN totals t ON t.group_id = m.group_id
)
