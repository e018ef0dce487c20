-- Raw cleared items after every daily pull's windowed merge, from empty.
WITH pulls AS (
  SELECT *, CAST(EXTRACTED_AT AS DATE) AS pull_day FROM cleared_lines
  WHERE AUGDT >= strftime(DATE_TRUNC('month', CAST(EXTRACTED_AT AS DATE)) - INTERVAL 1 MONTH, '%Y%m%d')
  QUALIFY ROW_NUMBER() OVER (PARTITION BY MANDT, BUKRS, KUNNR, GJAHR, BELNR, BUZEI, CAST(EXTRACTED_AT AS DATE)
                             ORDER BY EXTRACTED_AT DESC) = 1
),
firsts AS (
  SELECT * FROM pulls QUALIFY ROW_NUMBER() OVER (PARTITION BY MANDT, BUKRS, KUNNR, GJAHR, BELNR, BUZEI
                                                 ORDER BY pull_day) = 1
),
lasts AS (
  SELECT * FROM pulls QUALIFY ROW_NUMBER() OVER (PARTITION BY MANDT, BUKRS, KUNNR, GJAHR, BELNR, BUZEI
                                                 ORDER BY pull_day DESC) = 1
)
SELECT f.MANDT, f.BUKRS, f.KUNNR, f.UMSKZ, l.AUGDT, l.AUGBL, l.AUGGJ, f.ZUONR, f.GJAHR, f.BELNR, f.BUZEI,
  f.BUDAT, f.BLDAT, f.CPUDT, f.WAERS, f.XBLNR, f.BLART, f.MONAT, f.BSCHL, f.SHKZG, f.MWSKZ, l.DMBTR, l.WRBTR,
  f.SGTXT, l.ZFBDT, l.ZTERM, l.ZBD1T, f.REBZG, f.REBZJ, f.REBZZ, f.MABER, f.MANST, f.MSCHL, f.MANSP, f.MADAT,
  l.XARCH, l.EXTRACTED_AT
FROM firsts f JOIN lasts l ON l.MANDT = f.MANDT AND l.BUKRS = f.BUKRS AND l.KUNNR = f.KUNNR
  AND l.GJAHR = f.GJAHR AND l.BELNR = f.BELNR AND l.BUZEI = f.BUZEI
