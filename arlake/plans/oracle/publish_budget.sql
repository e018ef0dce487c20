-- The daily budget table after publishing the report month from empty.
WITH daily AS (
  SELECT p.day, p.is_business_day, p.slot, p.origin,
    CASE WHEN p.origin = 'OBSERVED' THEN p.cash WHEN NOT p.is_business_day THEN 0.0
         ELSE (t.t1 + t.t1 * COALESCE(t.k, 0.0)) * p.weight
              / SUM(CASE WHEN p.origin = 'FORECAST' AND p.is_business_day THEN p.weight END) OVER () END AS amount
  FROM daily_plan p CROSS JOIN (
    SELECT COALESCE((SELECT SUM(expected) FROM segments), 0.0) AS t1,
           (SELECT MAX(CAST(k AS DOUBLE)) FROM kfac) AS k) t
),
published AS (
  SELECT c.month_start, d.day, c.cutoff, d.origin, d.amount
  FROM daily d JOIN cutoffs c ON c.is_target AND DATE_TRUNC('month', d.day) = c.month_start
)
SELECT * FROM published
