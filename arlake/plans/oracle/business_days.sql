-- Holiday and business-day flags, ordinal and count in month, next business day.
SELECT * FROM business
