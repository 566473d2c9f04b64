vector_tokens AS (
  SELECT line_id, string_split(rtrim(value, ' '), ' ') AS toks FROM vector_lines
),
vector_numbers AS (
  SELECT line_id, toks,
         list_transform(toks, lambda t: CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                        THEN TRY_CAST(t AS DOUBLE) END) AS nums
  FROM vector_tokens
),
valid_vectors AS (
  SELECT line_id, nums AS features FROM vector_numbers
  WHERE COALESCE(len(toks) = 16 AND list_bool_and(list_transform(nums, lambda x: COALESCE(isfinite(x), false))), false)
),
stand_in_centers AS (
  SELECT features AS center, (row_number() OVER (ORDER BY first_id) - 1)::INTEGER AS cluster_id
  FROM (SELECT features, min(line_id) AS first_id FROM valid_vectors GROUP BY features ORDER BY first_id LIMIT 8)
),
vector_distances AS (
  SELECT v.line_id, c.cluster_id,
         list_sum(list_transform(range(1, len(v.features) + 1), lambda i: (v.features[i] - c.center[i]) * (v.features[i] - c.center[i]))) AS distance
  FROM valid_vectors v, stand_in_centers c
),
nearest_centers AS (
  SELECT line_id, cluster_id, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY distance, cluster_id) AS rn FROM vector_distances
  ) WHERE rn = 1
)
