-- First commercial versions of every customer with a sales area.
SELECT customer_id || '|2022-01-01' AS version_key, customer_id, channel, status,
  sha256(COALESCE(region, '') || '|' || COALESCE(route, '') || '|' || COALESCE(route_name, '') || '|' ||
         COALESCE(payment_terms, '') || '|' || COALESCE(salesperson_id, '') || '|' ||
         COALESCE(salesperson_name, '') || '|' || COALESCE(manager_id, '') || '|' ||
         COALESCE(manager_name, '') || '|' || COALESCE(status, '')) AS hash,
  DATE '2022-01-01' AS valid_from, CAST(NULL AS DATE) AS valid_to, TRUE AS is_current
FROM representative
