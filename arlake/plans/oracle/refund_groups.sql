-- Groups with one settled deposit cancelled by refund adjustments to within 1.00.
WITH dep AS (
  SELECT * FROM d
  WHERE NOT COALESCE(clearing_doc = doc_id AND EXISTS (
    SELECT 1 FROM cleared x
    WHERE x.doc_type = 'DZ' AND x.side = 'S' AND x.company = d.company
      AND x.customer_id = d.customer_id AND x.fiscal_year = d.fiscal_year
      AND x.doc_id = d.doc_id AND x.line_no <> d.line_no AND x.amount = d.amount), FALSE)
),
one AS (
  SELECT clearing_doc, clearing_year, SUM(amount) AS deposit_amount
  FROM dep GROUP BY clearing_doc, clearing_year HAVING COUNT(*) = 1
),
ref AS (
  SELECT clearing_doc, clearing_year, SUM(amount) AS refund_amount
  FROM cleared WHERE doc_type = 'SA' AND starts_with(text, 'DEVOL')
  GROUP BY clearing_doc, clearing_year
)
SELECT one.clearing_doc, one.clearing_year, CAST(deposit_amount AS DECIMAL(15,2)) AS deposit_amount,
       CAST(refund_amount AS DECIMAL(15,2)) AS refund_amount
FROM one JOIN ref ON ref.clearing_doc = one.clearing_doc AND ref.clearing_year = one.clearing_year
WHERE ABS(deposit_amount - refund_amount) < 1.00
