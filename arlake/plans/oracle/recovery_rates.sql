-- Recovery rate per bucket and collection type; thin cells take the bucket rate.
SELECT * FROM rates
