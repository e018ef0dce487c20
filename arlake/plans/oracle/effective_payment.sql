-- Paid date, days late and timing per invoice.
SELECT company, customer_id, fiscal_year, doc_id, line_no, paid_date, days_late, timing FROM facts
