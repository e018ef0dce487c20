-- Days to pay and on-time share per month and channel, platforms excluded.
SELECT CAST(DATE_TRUNC('month', f.paid_date) AS DATE) AS month, h.channel, COUNT(*) AS invoices,
  AVG(CAST(f.days_late AS DOUBLE)) AS avg_days,
  CASE WHEN SUM(CAST(f.amount AS DOUBLE)) <> 0
       THEN SUM(CAST(f.days_late AS DOUBLE) * CAST(f.amount AS DOUBLE)) / SUM(CAST(f.amount AS DOUBLE)) END
    AS weighted_days,
  CASE WHEN SUM(CAST(f.amount AS DOUBLE)) <> 0
       THEN SUM(CASE WHEN f.days_late <= 0 THEN CAST(f.amount AS DOUBLE) ELSE 0.0 END)
            / SUM(CAST(f.amount AS DOUBLE)) END AS on_time_share
FROM facts f LEFT JOIN commercial_hist h ON h.version_key = f.commercial_key
WHERE f.paid_date IS NOT NULL AND f.due_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_types t WHERE t.customer_id = f.customer_id
                  AND t.customer_type IN ('GATEWAY', 'MARKETPLACE'))
GROUP BY 1, 2
