-- One-row summary of the report month's budget.
SELECT c.month_start, c.cutoff, s.t1,
  CAST(COALESCE((SELECT SUM(d.amount) FROM daily_cash d WHERE d.day >= c.month_start AND d.day < c.cutoff), 0)
       AS DECIMAL(19,2)) AS t2,
  s.t1 * k.k AS t3, CAST(k.k AS DECIMAL(12,6)) AS k,
  s.t1 + CAST(COALESCE((SELECT SUM(d.amount) FROM daily_cash d WHERE d.day >= c.month_start
       AND d.day < c.cutoff), 0) AS DOUBLE) + s.t1 * k.k AS total,
  s.collectable_t1, s.segments, s.fallback_segments
FROM cutoffs c,
  (SELECT SUM(expected) AS t1,
     SUM(CASE WHEN co.is_collectable THEN expected ELSE 0.0 END) AS collectable_t1,
     COUNT(*) AS segments, CAST(SUM(CASE WHEN rate_origin = 'BUCKET' THEN 1 ELSE 0 END) AS BIGINT) AS fallback_segments
   FROM segments g LEFT JOIN collectors co ON co.collector_key = g.collector_key) s,
  (SELECT MAX(CAST(k AS DOUBLE)) AS k FROM kfac) k
WHERE c.is_target
