-- Cash per document date from customers in scope on that date.
SELECT * FROM daily_cash
