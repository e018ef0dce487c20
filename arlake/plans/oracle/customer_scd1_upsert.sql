-- Type 1 customer dimension from an empty start.
SELECT t.customer_id, t.tax_id, t.name, t.customer_type, c.country, c.region, c.created
FROM customer_types t LEFT JOIN customers c ON c.customer_id = t.customer_id
