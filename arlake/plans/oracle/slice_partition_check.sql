-- Whether the report month's slices partition the invoices settled in it.
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(19,2)) AS total,
  CAST(COALESCE(SUM(CASE WHEN slice_t IN ('ISSUED_IN_MONTH', 'DUE_IN_MONTH', 'EARLY', 'OVERDUE')
                    THEN amount END), 0) AS DECIMAL(19,2)) AS sliced_total,
  COUNT(*) AS invoices,
  COUNT(DISTINCT COALESCE(company, '') || '|' || COALESCE(customer_id, '') || '|' ||
        COALESCE(CAST(fiscal_year AS VARCHAR), '') || '|' || COALESCE(doc_id, '') || '|' ||
        COALESCE(CAST(line_no AS VARCHAR), '')) AS distinct_invoices,
  COUNT(CASE WHEN slice_t IS NULL OR slice_t NOT IN ('ISSUED_IN_MONTH', 'DUE_IN_MONTH', 'EARLY', 'OVERDUE')
             THEN 1 END) AS unlabelled
FROM settled
