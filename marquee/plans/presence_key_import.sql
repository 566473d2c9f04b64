WITH parts AS (
  SELECT key, ttl_seconds,
         TRY_CAST(regexp_extract(key, '^cluster_([0-9]+)_item_([0-9]+)_user_([0-9]+)$', 1) AS INTEGER) AS cluster_id,
         TRY_CAST(regexp_extract(key, '^cluster_([0-9]+)_item_([0-9]+)_user_([0-9]+)$', 2) AS BIGINT) AS item_id,
         TRY_CAST(regexp_extract(key, '^cluster_([0-9]+)_item_([0-9]+)_user_([0-9]+)$', 3) AS BIGINT) AS user_id
  FROM kv_snapshot
  WHERE regexp_full_match(key, 'cluster_([0-9]+)_item_([0-9]+)_user_([0-9]+)')
)
SELECT key, cluster_id, item_id, user_id, ttl_seconds FROM parts
WHERE cluster_id IS NOT NULL AND item_id IS NOT NULL AND user_id IS NOT NULL
