WITH {{tagged_views}}
SELECT "partition", "offset", arrival, ts_raw, item_id, user_id, cluster_id FROM tagged_views
