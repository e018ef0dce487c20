-- The bridge: the three link rules, one row per pair, first rule wins.
SELECT * FROM bridge
