-- Sales areas of the real organisation with Spanish route name and padded shipping code.
SELECT * FROM sales_areas_clean
