-- Customers with a report category.
SELECT customer_id, name, customer_type,
  CASE customer_type WHEN 'MARKETPLACE' THEN 'Marketplace' WHEN 'GATEWAY' THEN 'Transitoria'
       WHEN 'GENERIC' THEN 'Contado' ELSE 'Mayoreo' END AS report_category
FROM customer_types
