-- Bank money against counted payments, document by document.
WITH b AS (
  SELECT company, fiscal_year, doc_id, SUM(CASE WHEN side = 'S' THEN amount ELSE -amount END) AS bank, MIN(posting_date) AS day
  FROM bank WHERE doc_type = 'DZ' GROUP BY ALL
),
p AS (SELECT company, fiscal_year, doc_id, SUM(amount) AS counted, MIN(posting_date) AS day FROM all_pay GROUP BY ALL),
customer_lines AS (
  SELECT company, fiscal_year, doc_id, customer_id FROM cleared WHERE doc_type = 'DZ'
  UNION SELECT company, fiscal_year, doc_id, customer_id FROM open_items WHERE doc_type = 'DZ'
),
l AS (
  SELECT x.company, x.fiscal_year, x.doc_id, BOOL_OR(COALESCE(t.customer_type = 'GATEWAY', FALSE)) AS gateway, BOOL_OR(s.customer_id IS NOT NULL) AS in_scope
  FROM customer_lines x LEFT JOIN customer_types t ON t.customer_id = x.customer_id LEFT JOIN scope s ON s.customer_id = x.customer_id GROUP BY ALL
)
SELECT company, fiscal_year, doc_id, COALESCE(b.day, p.day) AS posting_date,
  CAST(COALESCE(bank, 0) AS DECIMAL(19,2)) AS bank_amount, CAST(COALESCE(counted, 0) AS DECIMAL(19,2)) AS counted_amount,
  CAST(COALESCE(bank, 0) - COALESCE(counted, 0) AS DECIMAL(19,2)) AS difference,
  CASE WHEN bank = counted THEN 'AGREES' WHEN bank <> counted THEN 'DIFFERS' WHEN bank IS NULL THEN 'NO_BANK_LINE'
       WHEN in_scope IS NULL THEN 'NO_CUSTOMER_LINE' WHEN gateway THEN 'GATEWAY'
       WHEN EXISTS (SELECT 1 FROM accounts a WHERE a.doc_id = d.doc_id AND a.fiscal_year = d.fiscal_year
                    AND a.gl_account IN ('1029900900', '1029900901')) THEN 'EXCLUDED_ACCOUNT'
       WHEN NOT in_scope THEN 'OUT_OF_SCOPE' ELSE 'NOT_CASH' END AS verdict
FROM (SELECT company, fiscal_year, doc_id FROM b UNION SELECT company, fiscal_year, doc_id FROM p) d
LEFT JOIN b USING (company, fiscal_year, doc_id) LEFT JOIN p USING (company, fiscal_year, doc_id) LEFT JOIN l USING (company, fiscal_year, doc_id)
