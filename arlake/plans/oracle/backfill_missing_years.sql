-- Cleansed cleared items of the clearing years 2022 to the latest pull's year.
SELECT c.* FROM cleared c, as_of a WHERE YEAR(c.clearing_date) BETWEEN 2022 AND YEAR(a.as_of)
