-- Newest pull of every cleared line of the production client.
SELECT * FROM latest_raw
