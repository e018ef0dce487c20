-- Per customer at the latest pull: signed open balance split by days overdue.
WITH lines AS (
  SELECT o.customer_id, CASE WHEN o.side = 'H' THEN -o.amount ELSE o.amount END AS s,
         CASE WHEN o.due_date < a.as_of THEN DATEDIFF('day', o.due_date, a.as_of) END AS d,
         o.dunning_level, a.as_of
  FROM open_items o, as_of a WHERE o.doc_type <> 'SA'
),
agg AS (
  SELECT MAX(as_of) AS snapshot_date, customer_id,
    CAST(COALESCE(SUM(s), 0) AS DECIMAL(19,2)) AS balance,
    CAST(COALESCE(SUM(CASE WHEN d IS NULL THEN s END), 0) AS DECIMAL(19,2)) AS not_due,
    CAST(COALESCE(SUM(CASE WHEN d BETWEEN 1 AND 16 THEN s END), 0) AS DECIMAL(19,2)) AS grace_1_16,
    CAST(COALESCE(SUM(CASE WHEN d >= 17 THEN s END), 0) AS DECIMAL(19,2)) AS overdue,
    CAST(COALESCE(SUM(CASE WHEN d BETWEEN 17 AND 31 THEN s END), 0) AS DECIMAL(19,2)) AS overdue_17_31,
    CAST(COALESCE(SUM(CASE WHEN d BETWEEN 32 AND 180 THEN s END), 0) AS DECIMAL(19,2)) AS overdue_32_180,
    CAST(COALESCE(SUM(CASE WHEN d >= 181 THEN s END), 0) AS DECIMAL(19,2)) AS overdue_181_plus,
    COUNT(*) AS open_lines, CAST(MAX(d) AS INTEGER) AS max_days_overdue,
    COUNT(dunning_level) AS dunned_lines, MAX(dunning_level) AS max_dunning_level
  FROM lines GROUP BY customer_id
)
SELECT g.*, hc.version_key AS commercial_key, hk.version_key AS credit_key
FROM agg g
LEFT JOIN commercial_hist hc ON hc.customer_id = g.customer_id AND g.snapshot_date >= hc.valid_from
     AND (hc.valid_to IS NULL OR g.snapshot_date <= hc.valid_to)
LEFT JOIN credit_hist hk ON hk.customer_id = g.customer_id AND g.snapshot_date >= hk.valid_from
     AND (hk.valid_to IS NULL OR g.snapshot_date <= hk.valid_to)
