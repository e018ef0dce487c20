-- Invoice lines in scope, cleared or open (open wins), with versions.
SELECT * FROM invoices
