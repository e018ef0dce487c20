-- Published daily budget against live cash with running totals.
WITH daily AS (
  SELECT p.day, p.is_business_day, p.slot, p.origin,
    CASE WHEN p.origin = 'OBSERVED' THEN p.cash WHEN NOT p.is_business_day THEN 0.0
         ELSE (t.t1 + t.t1 * COALESCE(t.k, 0.0)) * p.weight
              / SUM(CASE WHEN p.origin = 'FORECAST' AND p.is_business_day THEN p.weight END) OVER () END AS amount
  FROM daily_plan p CROSS JOIN (
    SELECT COALESCE((SELECT SUM(expected) FROM segments), 0.0) AS t1,
           (SELECT MAX(CAST(k AS DOUBLE)) FROM kfac) AS k) t
),
b AS (
SELECT day, amount AS budget FROM daily
),
j AS (
  SELECT COALESCE(b.day, d.day) AS day, b.budget, CAST(COALESCE(d.amount, 0) AS DECIMAL(19,2)) AS actual
  FROM b FULL OUTER JOIN (SELECT d.* FROM daily_cash d, month m WHERE d.day BETWEEN m.ms AND m.me) d
    ON d.day = b.day
)
SELECT day, budget, actual, CAST(actual AS DOUBLE) - budget AS difference,
  SUM(COALESCE(budget, 0.0)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS cumulative_budget,
  CAST(SUM(actual) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(19,2))
    AS cumulative_actual
FROM j
