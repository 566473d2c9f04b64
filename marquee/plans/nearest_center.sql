WITH {{valid_vectors}}
SELECT line_id, cluster_id, distance FROM nearest_centers
