-- Daily budget: observed cash before the cut-off, then T1 + T3 spread by weight.
WITH daily AS (
  SELECT p.day, p.is_business_day, p.slot, p.origin,
    CASE WHEN p.origin = 'OBSERVED' THEN p.cash WHEN NOT p.is_business_day THEN 0.0
         ELSE (t.t1 + t.t1 * t.k) * p.weight
              / SUM(CASE WHEN p.origin = 'FORECAST' AND p.is_business_day THEN p.weight END) OVER () END AS amount
  FROM daily_plan p CROSS JOIN (
    SELECT COALESCE((SELECT SUM(expected) FROM segments), 0.0) AS t1,
           (SELECT MAX(CAST(k AS DOUBLE)) FROM kfac) AS k) t
)
SELECT * FROM daily
