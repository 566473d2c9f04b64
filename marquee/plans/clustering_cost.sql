WITH {{valid_vectors}}
SELECT COALESCE(sum(distance), 0.0) AS cost, count(*)::BIGINT AS vectors FROM nearest_centers
