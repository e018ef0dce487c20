-- Every payment and invoice sharing a clearing group.
SELECT p.company, p.customer_id, p.fiscal_year AS pay_year, p.doc_id AS pay_doc, p.line_no AS pay_line,
       i.fiscal_year AS inv_year, i.doc_id AS inv_doc, i.line_no AS inv_line,
       p.clearing_doc, p.clearing_date, 'GROUP' AS rule
FROM payments p JOIN invoices i
  ON i.clearing_doc = p.clearing_doc AND i.clearing_year = p.clearing_year
