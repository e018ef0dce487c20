-- Mean absolute percentage error and bias of the backtest.
SELECT COUNT(*) AS months, AVG(ABS(error_pct)) AS mape, AVG(error_pct) AS bias
FROM backtest WHERE error_pct IS NOT NULL
