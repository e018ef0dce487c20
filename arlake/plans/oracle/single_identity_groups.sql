-- Clearing groups whose lines of known customers share one tax identity.
SELECT l.clearing_doc, l.clearing_year,
       MIN(COALESCE(c.tax_id, 'NO_TAX_ID_' || c.customer_id)) AS identity
FROM cleared l JOIN customers c ON c.customer_id = l.customer_id
GROUP BY l.clearing_doc, l.clearing_year
HAVING COUNT(DISTINCT COALESCE(c.tax_id, 'NO_TAX_ID_' || c.customer_id)) = 1
