-- Invoices of the last 36 months plus all open, open ones with today's version and bucket.
WITH i AS (
  SELECT f.*, a.as_of,
    CASE WHEN f.is_cleared THEN f.commercial_key ELSE h.version_key END AS key_used
  FROM facts f CROSS JOIN as_of a
  LEFT JOIN commercial_hist h ON h.customer_id = f.customer_id AND a.as_of >= h.valid_from
       AND (h.valid_to IS NULL OR a.as_of <= h.valid_to)
  WHERE f.clearing_date >= CAST(DATE_TRUNC('month', a.as_of) - INTERVAL 36 MONTH AS DATE) OR NOT f.is_cleared
)
SELECT i.company, i.customer_id, i.fiscal_year, i.doc_id, i.line_no, i.amount, i.due_date, i.paid_date,
  i.is_cleared, i.key_used AS commercial_key,
  CASE WHEN i.is_cleared OR i.due_date IS NULL THEN NULL
       WHEN DATEDIFF('day', i.due_date, i.as_of) < 0 AND i.due_date <= LAST_DAY(i.as_of) THEN 'A1'
       WHEN DATEDIFF('day', i.due_date, i.as_of) < 0 THEN 'A2'
       WHEN DATEDIFF('day', i.due_date, i.as_of) <= 30 THEN 'B'
       WHEN DATEDIFF('day', i.due_date, i.as_of) <= 60 THEN 'C'
       WHEN DATEDIFF('day', i.due_date, i.as_of) <= 90 THEN 'D'
       WHEN DATEDIFF('day', i.due_date, i.as_of) <= 180 THEN 'E'
       WHEN DATEDIFF('day', i.due_date, i.as_of) <= 365 THEN 'F' ELSE 'G' END AS bucket,
  CASE WHEN i.paid_date IS NULL THEN NULL WHEN i.doc_date >= DATE_TRUNC('month', i.paid_date) THEN 'ISSUED_IN_MONTH'
       ELSE i.timing END AS slice,
  COALESCE(NULLIF(TRIM(h.channel), ''), '(NO CHANNEL)') AS channel_key,
  COALESCE(NULLIF(UPPER(TRIM(h.region)), ''), '(NO REGION)') AS region_key
FROM i LEFT JOIN commercial_hist h ON h.version_key = i.key_used
