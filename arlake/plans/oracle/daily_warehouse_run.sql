-- Rows and amounts of each table that the daily chain publishes from an empty store.
WITH evicted AS (
  SELECT amount FROM cleared c WHERE NOT EXISTS (SELECT 1 FROM open_items o WHERE o.company = c.company
    AND o.customer_id = c.customer_id AND o.fiscal_year = c.fiscal_year AND o.doc_id = c.doc_id AND o.line_no = c.line_no)
),
totals AS (
  SELECT 'cleared_items' AS "table", COUNT(*) AS rows, SUM(amount) AS amount FROM evicted
  UNION ALL SELECT 'open_items', COUNT(*), SUM(amount) FROM open_items
  UNION ALL SELECT 'doc_headers', COUNT(*), NULL FROM headers
  UNION ALL SELECT 'bank_lines', COUNT(*), SUM(amount) FROM bank
  UNION ALL SELECT 'commercial_history', COUNT(*), NULL FROM commercial_hist
  UNION ALL SELECT 'payments', COUNT(*), SUM(amount) FROM all_pay
  UNION ALL SELECT 'invoices', COUNT(*), SUM(amount) FROM invoices
  UNION ALL SELECT 'links', COUNT(*), NULL FROM bridge
  UNION ALL SELECT 'unapplied', COUNT(*), NULL FROM unapplied
  UNION ALL SELECT 'balance_snapshot', COUNT(DISTINCT customer_id), SUM(CASE WHEN side = 'H' THEN -amount ELSE amount END)
    FROM open_items WHERE doc_type <> 'SA'
)
SELECT "table", rows, CAST(amount AS DECIMAL(19,2)) AS amount FROM totals
