-- Invoices paid in the report month by days late.
SELECT CASE WHEN days_late IS NULL THEN 'NO_DUE_DATE' WHEN days_late < 0 THEN 'EARLY'
            WHEN days_late = 0 THEN 'ON_DAY' WHEN days_late <= 15 THEN 'LATE_1_15'
            WHEN days_late <= 30 THEN 'LATE_16_30' WHEN days_late <= 60 THEN 'LATE_31_60'
            ELSE 'LATE_OVER_60' END AS band,
       COUNT(*) AS invoices, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(19,2)) AS amount
FROM settled GROUP BY 1
