-- Lowest-counter salesperson, analyst, manager and field collector per sales area.
SELECT * FROM partners
