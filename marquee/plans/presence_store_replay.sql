WITH {{counted_views}},
marks AS (
  SELECT 'cluster_' || cluster_id || '_item_' || item_id || '_user_' || user_id AS key, max(arrival) AS set_at
  FROM counted_views
  WHERE arrival > TIMESTAMPTZ '2026-03-08 19:30:00+00' AND arrival <= TIMESTAMPTZ '2026-03-08 20:00:00+00'
  GROUP BY ALL
)
SELECT key, '1' AS value, set_at + INTERVAL 1 HOUR AS expires_at FROM marks
UNION ALL
SELECT key, value, CASE WHEN ttl_seconds <> -1 THEN TIMESTAMPTZ '2026-03-08 19:30:00+00' + to_seconds(ttl_seconds) END
FROM kv_snapshot
WHERE key NOT IN (SELECT key FROM marks) AND (ttl_seconds = -1 OR ttl_seconds > 1800)
