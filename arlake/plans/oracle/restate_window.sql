-- Payments fact restated for the daily window from an empty store.
WITH restated AS (
  SELECT p.* FROM payments p, as_of a
  WHERE p.clearing_date >= CAST(DATE_TRUNC('month', a.as_of) - INTERVAL 1 MONTH AS DATE)
    AND p.clearing_date < a.as_of + INTERVAL 1 DAY
  UNION ALL SELECT * FROM open_pay
)
SELECT * FROM restated
