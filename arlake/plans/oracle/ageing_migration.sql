-- Invoices and amounts by ageing band on each month end and the one before, invoice by invoice.
WITH month_ends AS (
  SELECT CAST(LAST_DAY(g) AS DATE) AS day FROM as_of,
    generate_series(TIMESTAMP '2021-12-01', CAST(DATE_TRUNC('month', as_of) - INTERVAL 1 DAY AS TIMESTAMP), INTERVAL 1 MONTH) t(g)
),
states AS (
  SELECT m.day, i.company, i.customer_id, i.fiscal_year, i.doc_id, i.line_no, i.amount,
    CASE WHEN i.posting_date > m.day THEN 'NEW' WHEN i.clearing_date <= m.day THEN 'CLEARED'
         WHEN i.due_date IS NULL OR i.due_date >= m.day THEN 'NOT_DUE'
         WHEN DATEDIFF('day', i.due_date, m.day) <= 16 THEN 'GRACE_1_16'
         WHEN DATEDIFF('day', i.due_date, m.day) <= 31 THEN 'OVERDUE_17_31'
         WHEN DATEDIFF('day', i.due_date, m.day) <= 180 THEN 'OVERDUE_32_180' ELSE 'OVERDUE_181_PLUS' END AS band
  FROM invoices i, month_ends m
  WHERE i.posting_date IS NOT NULL AND (NOT i.is_cleared OR i.clearing_date IS NOT NULL)
),
steps AS (
  SELECT day, amount, band AS to_band, LAG(band) OVER (
    PARTITION BY company, customer_id, fiscal_year, doc_id, line_no ORDER BY day) AS from_band
  FROM states
)
SELECT day AS month_end, from_band, to_band, COUNT(*) AS invoices, CAST(SUM(amount) AS DECIMAL(19,2)) AS amount
FROM steps WHERE from_band IS NOT NULL AND from_band <> 'CLEARED' AND to_band <> 'NEW'
GROUP BY day, from_band, to_band
