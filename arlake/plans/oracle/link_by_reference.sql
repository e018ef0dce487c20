-- Partial payments linked to the open invoice their child's open line names.
SELECT * FROM reference
