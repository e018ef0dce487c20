-- Rows and signed net per clearing month, raw against cleansed.
WITH raw AS (
  SELECT * FROM cleared_lines WHERE TRIM(MANDT) = '310'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY MANDT, BUKRS, KUNNR, GJAHR, BELNR, BUZEI
                             ORDER BY EXTRACTED_AT DESC) = 1
),
l AS (
  SELECT SUBSTRING(TRIM(AUGDT), 1, 6) AS period, COUNT(*) AS left_rows,
         CAST(COALESCE(SUM(CASE WHEN TRIM(SHKZG) = 'H' THEN -COALESCE(DMBTR, 0)
                                ELSE COALESCE(DMBTR, 0) END), 0) AS DECIMAL(19,2)) AS left_net
  FROM raw GROUP BY 1
),
r AS (
  SELECT strftime(clearing_date, '%Y%m') AS period, COUNT(*) AS right_rows,
         CAST(COALESCE(SUM(CASE WHEN side = 'H' THEN -amount ELSE amount END), 0)
              AS DECIMAL(19,2)) AS right_net
  FROM cleared GROUP BY 1
)
SELECT COALESCE(l.period, r.period) AS period, COALESCE(l.left_rows, 0) AS left_rows,
       CAST(COALESCE(l.left_net, 0) AS DECIMAL(19,2)) AS left_net,
       COALESCE(r.right_rows, 0) AS right_rows,
       CAST(COALESCE(r.right_net, 0) AS DECIMAL(19,2)) AS right_net,
       CASE WHEN COALESCE(l.left_rows, 0) = COALESCE(r.right_rows, 0)
             AND COALESCE(l.left_net, 0) = COALESCE(r.right_net, 0) THEN 'OK' ELSE 'MISMATCH' END
         AS verdict
FROM l FULL OUTER JOIN r ON l.period IS NOT DISTINCT FROM r.period
