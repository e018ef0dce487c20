-- Cleansed cleared items reloaded for [2022-01-01, first day of the month before the latest pull).
SELECT c.* FROM cleared c, month m WHERE c.clearing_date >= DATE '2022-01-01' AND c.clearing_date < m.ms
