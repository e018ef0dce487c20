-- The in-month factor k from the calibration months.
SELECT * FROM kfac
