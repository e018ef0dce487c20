-- Start, end and 4th business day of the report month and the 24 months before it.
SELECT * FROM cutoffs
