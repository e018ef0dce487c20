-- Open payment lines by the cash rule.
SELECT * FROM open_pay
