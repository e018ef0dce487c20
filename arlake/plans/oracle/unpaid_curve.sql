-- Share of invoiced money still unpaid by days since the due date; each day looks at all invoices anew.
WITH seen AS (
  SELECT h.channel, f.amount, f.paid_date IS NOT NULL AS is_paid,
    DATEDIFF('day', f.due_date, COALESCE(f.paid_date, CASE WHEN f.is_cleared THEN f.clearing_date ELSE a.as_of END)) AS day
  FROM facts f LEFT JOIN commercial_hist h ON h.version_key = f.commercial_key, as_of a
  WHERE f.due_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM customer_types t WHERE t.customer_id = f.customer_id AND t.customer_type IN ('GATEWAY', 'MARKETPLACE'))
),
paid_days AS (SELECT channel, day, SUM(amount) AS paid FROM seen WHERE is_paid GROUP BY ALL HAVING SUM(amount) > 0),
risk AS (
  SELECT p.channel, p.day, p.paid, SUM(s.amount) AS at_risk
  FROM paid_days p JOIN seen s ON s.channel IS NOT DISTINCT FROM p.channel AND s.day >= p.day GROUP BY ALL
)
SELECT channel, CAST(day AS INTEGER) AS day, CAST(at_risk AS DECIMAL(19,2)) AS at_risk, CAST(paid AS DECIMAL(19,2)) AS paid,
  PRODUCT(1 - CAST(paid AS DOUBLE) / CAST(at_risk AS DOUBLE)) OVER (PARTITION BY channel ORDER BY day) AS unpaid_share
FROM risk
