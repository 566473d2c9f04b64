WITH {{tagged_views}}
SELECT cluster_id, item_id, count(DISTINCT user_id)::BIGINT AS viewers
FROM tagged_views
WHERE arrival <= TIMESTAMPTZ '2026-03-08 20:00:00+00'
  AND arrival + INTERVAL 3600 SECOND > TIMESTAMPTZ '2026-03-08 20:00:00+00'
GROUP BY cluster_id, item_id
