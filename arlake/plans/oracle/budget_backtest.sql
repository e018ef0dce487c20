-- Bucket-only rates and k fitted on two training years; budget against cash per test month.
SELECT * FROM backtest
