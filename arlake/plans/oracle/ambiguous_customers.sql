-- Customers with more than one ACTIVE sales area.
SELECT customer_id, COUNT(*) AS active_areas FROM status WHERE status = 'ACTIVE'
GROUP BY customer_id HAVING COUNT(*) > 1
