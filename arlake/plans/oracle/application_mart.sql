-- Links of the last 36 months with single-column keys.
SELECT COALESCE(b.company, '') || '|' || COALESCE(CAST(b.pay_year AS VARCHAR), '') || '|' ||
         COALESCE(b.pay_doc, '') || '|' || COALESCE(CAST(b.pay_line AS VARCHAR), '') AS payment_key,
       COALESCE(b.company, '') || '|' || COALESCE(CAST(b.inv_year AS VARCHAR), '') || '|' ||
         COALESCE(b.inv_doc, '') || '|' || COALESCE(CAST(b.inv_line AS VARCHAR), '') AS invoice_key,
       b.customer_id, b.clearing_doc, b.clearing_date, b.rule
FROM bridge b, as_of a
WHERE b.clearing_date >= CAST(DATE_TRUNC('month', a.as_of) - INTERVAL 36 MONTH AS DATE)
