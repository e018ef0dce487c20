-- Links through a child document to invoices of its final groups.
SELECT * FROM second_hop
