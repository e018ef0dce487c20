-- Channel and region members over all commercial versions, plus unknown members.
SELECT 'channel' AS dimension, member_key, member_key AS label, member_key <> '(UNKNOWN)' AS is_in_scope,
       FALSE AS is_commercial
FROM (SELECT DISTINCT TRIM(channel) AS member_key FROM commercial_hist WHERE TRIM(channel) IN ('10', '40', '60')
      UNION ALL SELECT '(UNKNOWN)')
UNION ALL
SELECT 'region', member_key, member_key, FALSE, member_key <> '(UNKNOWN)'
FROM (SELECT DISTINCT UPPER(TRIM(region)) AS member_key FROM commercial_hist
      WHERE NULLIF(UPPER(TRIM(region)), '') IS NOT NULL UNION ALL SELECT '(UNKNOWN)')
