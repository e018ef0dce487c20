-- Reporting calendar: all calendar and business-day columns, month start, Monday week start, months ago and period label.
SELECT c.*, b.* EXCLUDE (day), CAST(DATE_TRUNC('month', c.day) AS DATE) AS month_start,
  CAST(c.day - CAST(((DAYOFWEEK(c.day) + 6) % 7) AS INTEGER) AS DATE) AS week_start,
  CAST((YEAR(a.as_of) * 12 + MONTH(a.as_of)) - (c.year * 12 + c.month) AS INTEGER) AS months_ago,
  CASE WHEN (YEAR(a.as_of) * 12 + MONTH(a.as_of)) - (c.year * 12 + c.month) = 0 THEN 'Mes actual'
       ELSE c.month_label END AS period,
  FALSE AS has_budget
FROM calendar c JOIN business b ON b.day = c.day, as_of a
