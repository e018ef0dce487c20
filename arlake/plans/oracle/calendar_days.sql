-- Calendar from 2022-01-01 to one year after the latest pull.
SELECT * FROM calendar
