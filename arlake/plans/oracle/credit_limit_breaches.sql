-- Runs of days on which a customer owed more than its limit, from the balance of every single day.
WITH days AS (SELECT CAST(g AS DATE) AS day FROM as_of, generate_series(TIMESTAMP '2022-01-01', CAST(as_of AS TIMESTAMP), INTERVAL 1 DAY) t(g)),
lines AS (
  SELECT customer_id, side, amount, posting_date, DATE '9999-12-31' AS closed FROM open_items WHERE doc_type <> 'SA'
  UNION ALL SELECT customer_id, side, amount, posting_date, clearing_date FROM cleared c WHERE doc_type <> 'SA'
    AND NOT EXISTS (SELECT 1 FROM open_items o WHERE o.company = c.company AND o.customer_id = c.customer_id
                    AND o.fiscal_year = c.fiscal_year AND o.doc_id = c.doc_id AND o.line_no = c.line_no)
),
over_days AS (
  SELECT k.customer_id, k.credit_limit, d.day, COALESCE(SUM(CASE WHEN l.side = 'H' THEN -l.amount ELSE l.amount END), 0) AS balance
  FROM credit k CROSS JOIN days d LEFT JOIN lines l ON l.customer_id = k.customer_id AND l.posting_date <= d.day AND l.closed > d.day
  WHERE k.credit_limit <> 0 GROUP BY ALL HAVING COALESCE(SUM(CASE WHEN l.side = 'H' THEN -l.amount ELSE l.amount END), 0) > k.credit_limit
),
runs AS (SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS run FROM over_days)
SELECT customer_id, MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INTEGER) AS days, credit_limit,
  CAST(MAX(balance) AS DECIMAL(19,2)) AS peak_balance, ARG_MIN(day, (-balance, day)) AS peak_day, MAX(day) = (SELECT as_of FROM as_of) AS is_current
FROM runs GROUP BY customer_id, credit_limit, run
