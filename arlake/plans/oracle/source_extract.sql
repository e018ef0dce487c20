-- The raw cleared extract of the production client, unchanged.
SELECT * FROM cleared_lines WHERE TRIM(MANDT) = '310'
