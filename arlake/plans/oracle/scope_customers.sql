-- Customers with any commercial version in scope (no stored history: one version each).
SELECT customer_id FROM scope
