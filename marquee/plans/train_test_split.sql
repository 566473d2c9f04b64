WITH tokens AS (
  SELECT line_id, string_split(rtrim(value, ' '), ' ') AS toks FROM vector_lines
), valid AS (
  SELECT line_id FROM tokens
  WHERE COALESCE(len(toks) = 16 AND list_bool_and(list_transform(toks,
          lambda t: COALESCE(regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                        AND isfinite(TRY_CAST(t AS DOUBLE)), false))), false)
)
SELECT line_id,
       CASE WHEN ('0x' || substr(md5('123:' || line_id), 1, 8))::UBIGINT % 100 < 60 THEN 'train' ELSE 'test' END AS split
FROM valid
