-- Cleared lines of invoice types F1-F6, either side.
SELECT company, customer_id, fiscal_year, doc_id, line_no, doc_date, due_date, posting_date,
       clearing_date, clearing_doc, clearing_year, amount
FROM cleared WHERE doc_type IN ('F1', 'F2', 'F3', 'F4', 'F5', 'F6')
