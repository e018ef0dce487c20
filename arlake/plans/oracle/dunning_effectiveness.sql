-- Dunned open invoices per month and level, and the part of the amount paid within 30 days.
WITH runs AS (
  SELECT NULLIF(TRIM(BUKRS), '') AS company, LTRIM(TRIM(KUNNR), '0') AS customer_id, TRY_CAST(TRIM(GJAHR) AS INTEGER) AS fiscal_year,
    TRIM(BELNR) AS doc_id, TRY_CAST(TRIM(BUZEI) AS INTEGER) AS line_no, NULLIF(TRIM(MAHNN), '') AS level, TRIM(LAUFI) AS run_id,
    TRY_STRPTIME(TRIM(LAUFD), '%Y%m%d')::DATE AS run_date, COALESCE(DMSHB, 0) AS dunned
  FROM dunning_runs WHERE TRIM(MANDT) = '310'
),
open_when_dunned AS (
  SELECT r.*, f.paid_date, CAST(DATE_TRUNC('month', r.run_date) AS DATE) AS month
  FROM runs r JOIN facts f ON f.company = r.company AND f.customer_id = r.customer_id AND f.fiscal_year = r.fiscal_year
    AND f.doc_id = r.doc_id AND f.line_no = r.line_no
  WHERE r.level IS NOT NULL AND r.run_date IS NOT NULL AND (f.clearing_date IS NULL OR f.clearing_date >= r.run_date)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY month, r.level, r.company, r.customer_id, r.fiscal_year, r.doc_id, r.line_no
                             ORDER BY r.run_date, r.run_id) = 1
),
sums AS (
  SELECT month, level, COUNT(*) AS invoices, SUM(dunned) AS dunned,
    COALESCE(SUM(dunned) FILTER (paid_date BETWEEN run_date AND run_date + 30), 0) AS collected
  FROM open_when_dunned GROUP BY month, level
)
SELECT month, level, invoices, CAST(dunned AS DECIMAL(19,2)) AS dunned, CAST(collected AS DECIMAL(19,2)) AS collected,
  CAST(collected AS DOUBLE) / NULLIF(CAST(dunned AS DOUBLE), 0) AS share, LAST_DAY(month) + 30 < as_of AS is_final
FROM sums, as_of
