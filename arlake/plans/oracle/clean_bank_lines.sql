-- Cleared and open bank-account lines in one typed shape, newest pull per line.
SELECT * FROM bank
