-- Mean share of business-day cash per slot over the calibration months.
SELECT * FROM profile
