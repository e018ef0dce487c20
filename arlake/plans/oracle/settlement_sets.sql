-- The set of payments and invoices to which each cleared payment belongs: all groups reached from its own.
SELECT * FROM (
WITH RECURSIVE carried AS (
  SELECT clearing_year || '|' || clearing_doc AS a, fiscal_year || '|' || doc_id AS b FROM cleared
  WHERE doc_type = 'DZ' AND posting_key = '15' AND clearing_year IS NOT NULL AND clearing_doc IS NOT NULL
    AND fiscal_year IS NOT NULL AND doc_id IS NOT NULL
),
both_ways AS (SELECT a, b FROM carried UNION SELECT b, a FROM carried),
reached AS (SELECT a AS start, a AS node FROM both_ways UNION SELECT r.start, l.b FROM reached r JOIN both_ways l ON l.a = r.node),
named AS (SELECT start, MIN(node) AS set_name FROM reached GROUP BY start),
p AS (
  SELECT x.*, COALESCE(n.set_name, x.clearing_year || '|' || x.clearing_doc, 'alone ' || ROW_NUMBER() OVER ()) AS set_name
  FROM payments x LEFT JOIN named n ON n.start = x.clearing_year || '|' || x.clearing_doc
),
i AS (
  SELECT COALESCE(n.set_name, x.clearing_year || '|' || x.clearing_doc) AS set_name, COUNT(*) AS invoices, SUM(x.amount) AS invoiced
  FROM invoices x LEFT JOIN named n ON n.start = x.clearing_year || '|' || x.clearing_doc WHERE x.is_cleared GROUP BY 1
)
SELECT p.company, p.customer_id, p.fiscal_year, p.doc_id, p.line_no, p.amount,
  FIRST_VALUE(p.clearing_year) OVER s AS set_year, FIRST_VALUE(p.clearing_doc) OVER s AS set_doc,
  COUNT(*) OVER w AS payments, CAST(SUM(p.amount) OVER w AS DECIMAL(19,2)) AS cash,
  COALESCE(i.invoices, 0) AS invoices, CAST(COALESCE(i.invoiced, 0) AS DECIMAL(19,2)) AS invoiced,
  CASE WHEN i.invoices IS NULL THEN 'UNIDENTIFIED' WHEN i.invoices = 1 OR COUNT(*) OVER w = 1 THEN 'IDENTIFIED' ELSE 'LOT' END AS status
FROM p LEFT JOIN i ON i.set_name = p.set_name
WINDOW w AS (PARTITION BY p.set_name), s AS (PARTITION BY p.set_name ORDER BY p.clearing_year, p.clearing_doc)
)
