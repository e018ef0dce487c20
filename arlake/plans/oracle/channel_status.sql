-- Commercial status of every sales area, first matching rule wins.
SELECT * FROM status
