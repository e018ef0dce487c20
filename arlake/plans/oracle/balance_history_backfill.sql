-- Balance, ageing and open lines of every customer on each past month end, line by line.
WITH month_ends AS (
  SELECT CAST(LAST_DAY(g) AS DATE) AS day FROM as_of,
    generate_series(TIMESTAMP '2022-01-01', CAST(DATE_TRUNC('month', as_of) - INTERVAL 1 DAY AS TIMESTAMP), INTERVAL 1 MONTH) t(g)
),
lines AS (
  SELECT customer_id, doc_type, side, amount, posting_date, due_date, CAST('9999-12-31' AS DATE) AS closed FROM open_items
  UNION ALL SELECT customer_id, doc_type, side, amount, posting_date, due_date, clearing_date FROM cleared c
  WHERE NOT EXISTS (SELECT 1 FROM open_items o WHERE o.company = c.company AND o.customer_id = c.customer_id
    AND o.fiscal_year = c.fiscal_year AND o.doc_id = c.doc_id AND o.line_no = c.line_no)
),
states AS (
  SELECT m.day, l.customer_id, CASE WHEN l.side = 'H' THEN -l.amount ELSE l.amount END AS s,
    CASE WHEN l.due_date < m.day THEN DATEDIFF('day', l.due_date, m.day) END AS d
  FROM lines l JOIN month_ends m ON l.posting_date <= m.day AND l.closed > m.day WHERE l.doc_type <> 'SA'
)
SELECT day AS snapshot_date, customer_id, CAST(SUM(s) AS DECIMAL(19,2)) AS balance,
  CAST(COALESCE(SUM(s) FILTER (d IS NULL), 0) AS DECIMAL(19,2)) AS not_due,
  CAST(COALESCE(SUM(s) FILTER (d <= 16), 0) AS DECIMAL(19,2)) AS grace_1_16,
  CAST(COALESCE(SUM(s) FILTER (d >= 17), 0) AS DECIMAL(19,2)) AS overdue,
  CAST(COALESCE(SUM(s) FILTER (d BETWEEN 17 AND 31), 0) AS DECIMAL(19,2)) AS overdue_17_31,
  CAST(COALESCE(SUM(s) FILTER (d BETWEEN 32 AND 180), 0) AS DECIMAL(19,2)) AS overdue_32_180,
  CAST(COALESCE(SUM(s) FILTER (d >= 181), 0) AS DECIMAL(19,2)) AS overdue_181_plus, COUNT(*) AS open_lines
FROM states GROUP BY day, customer_id
