-- Payments outside the bridge with the first reason that explains them.
SELECT * FROM unapplied
