WITH tokens AS (
  SELECT line_id, string_split(rtrim(value, ' '), ' ') AS toks FROM vector_lines
), numbers AS (
  SELECT line_id, toks,
         list_transform(toks, lambda t: CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                        THEN TRY_CAST(t AS DOUBLE) END) AS nums
  FROM tokens
), checked AS (
  SELECT line_id, nums,
         COALESCE(len(toks) = 16 AND list_bool_and(list_transform(nums, lambda x: COALESCE(isfinite(x), false))), false) AS ok
  FROM numbers
)
SELECT line_id, CASE WHEN ok THEN nums END AS features, ok AS valid FROM checked
