-- The report month's cash split by whether linked invoices were paid in the month.
WITH inv AS (
  SELECT f.company, f.fiscal_year, f.doc_id, f.line_no,
         MAX(CASE WHEN f.paid_date BETWEEN m.ms AND m.me THEN 1 ELSE 0 END) AS in_month
  FROM facts f, month m GROUP BY 1, 2, 3, 4
),
per_pay AS (
  SELECT b.company, b.pay_year, b.pay_doc, b.pay_line, COUNT(*) AS n, SUM(COALESCE(i.in_month, 0)) AS k
  FROM bridge b LEFT JOIN inv i ON i.company = b.company AND i.fiscal_year = b.inv_year
    AND i.doc_id = b.inv_doc AND i.line_no = b.inv_line
  GROUP BY 1, 2, 3, 4
),
c AS (
  SELECT p.amount, CASE WHEN x.n IS NULL THEN 'UNLINKED' WHEN x.k = x.n THEN 'ALL_IN_MONTH'
                        WHEN x.k = 0 THEN 'NONE_IN_MONTH' ELSE 'SOME_IN_MONTH' END AS class
  FROM month_pay p LEFT JOIN per_pay x ON x.company = p.company AND x.pay_year = p.fiscal_year
    AND x.pay_doc = p.doc_id AND x.pay_line = p.line_no
),
g AS (
  SELECT class, COUNT(*) AS payments, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(19,2)) AS amount
  FROM c GROUP BY class
)
SELECT class, payments, amount,
  CASE WHEN SUM(amount) OVER () <> 0 THEN 100.0 * CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER () AS DOUBLE) END AS share
FROM g
