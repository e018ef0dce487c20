-- The bridge rebuilt period by period: equal to one full rebuild.
SELECT * FROM bridge
