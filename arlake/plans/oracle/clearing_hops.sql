-- Edges child document -> final group with the count of payment documents feeding the child.
WITH edges AS (
  SELECT DISTINCT doc_id AS child_doc, clearing_doc AS final_group, clearing_year AS final_year
  FROM cleared WHERE doc_type = 'DZ' AND posting_key = '15' AND clearing_doc IS NOT NULL
)
SELECT e.child_doc, e.final_group, e.final_year, g.payments_in
FROM edges e LEFT JOIN guard g ON g.child_doc = e.child_doc
