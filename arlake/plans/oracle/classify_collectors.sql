-- One collector per upper-cased analyst name with type and flags.
SELECT * FROM collectors
