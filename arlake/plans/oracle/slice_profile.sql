-- Invoices paid in the report month per date slice.
WITH g AS (
  SELECT slice_d AS slice, COUNT(*) AS invoices, COUNT(DISTINCT customer_id) AS customers,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(19,2)) AS amount, MIN(doc_date) AS oldest_doc_date,
         MIN(due_date) AS oldest_due_date
  FROM settled GROUP BY slice_d
)
SELECT slice, invoices, customers, amount,
  CASE WHEN SUM(amount) OVER () <> 0 THEN 100.0 * CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER () AS DOUBLE) END AS share,
  oldest_doc_date, oldest_due_date FROM g
