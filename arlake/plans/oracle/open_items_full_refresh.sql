-- The stored raw open items after a full refresh: exactly today's extract.
SELECT * FROM open_lines
