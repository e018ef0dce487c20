-- Open portfolio of each month at its cut-off, bucketed, with what was collected by month end.
SELECT month_start, company, customer_id, fiscal_year, doc_id, line_no, amount, bucket, collector_key,
       collection_type, region, channel, status, collected FROM portfolio
