WITH tokens AS (
  SELECT string_split(rtrim(value, ' '), ' ') AS toks FROM vector_lines
), numbers AS (
  SELECT list_transform(toks, lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                        THEN TRY_CAST(t AS DOUBLE) END) AS nums, toks
  FROM tokens
), vecs AS (
  SELECT nums FROM numbers
  WHERE COALESCE(len(toks) = 16 AND list_bool_and(list_transform(nums, lambda x: COALESCE(isfinite(x), false))), false)
)
SELECT (d - 1)::INTEGER AS dim, avg(nums[d]) AS mean, var_samp(nums[d]) AS variance
FROM vecs, range(1, 17) AS r(d) GROUP BY d
