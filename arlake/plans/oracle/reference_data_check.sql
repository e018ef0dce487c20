-- Unreviewed collectors and holidays per calendar year.
SELECT 'UNREVIEWED_COLLECTORS' AS "check", CAST(NULL AS VARCHAR) AS member,
       COUNT(CASE WHEN NOT is_reviewed THEN 1 END) AS value FROM collectors
UNION ALL
SELECT 'HOLIDAYS', CAST(YEAR(day) AS VARCHAR), COUNT(CASE WHEN is_holiday THEN 1 END) FROM business
GROUP BY YEAR(day)
