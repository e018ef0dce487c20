-- Cleared customer payment lines counted as cash, credit-positive, with account and versions.
SELECT * FROM counted
