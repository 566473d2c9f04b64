WITH {{kept_lines}}, {{parsed_lines}},
view_input AS (SELECT * FROM view_messages), {{decoded_views}},
rating_input AS (SELECT * FROM rating_messages), {{decoded_ratings}},
{{current_segments}},
vector_checks AS (
  SELECT COALESCE(len(toks) = 16 AND list_bool_and(list_transform(toks,
           lambda t: COALESCE(regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                         AND isfinite(TRY_CAST(t AS DOUBLE)), false))), false) AS valid
  FROM (SELECT string_split(rtrim(value, ' '), ' ') AS toks FROM vector_lines)
)
SELECT 'rating_lines' AS source, count(*)::BIGINT AS total, count(*) FILTER (WHERE NOT valid)::BIGINT AS rejected FROM parsed_lines
UNION ALL
SELECT 'vector_lines', count(*)::BIGINT, count(*) FILTER (WHERE NOT valid)::BIGINT FROM vector_checks
UNION ALL
SELECT 'rating_messages', count(*)::BIGINT, count(*) FILTER (WHERE NOT valid)::BIGINT FROM decoded_ratings
UNION ALL
SELECT 'view_messages', count(*)::BIGINT, count(*) FILTER (WHERE NOT valid)::BIGINT FROM decoded_views
UNION ALL
SELECT 'unknown_viewers', count(*)::BIGINT,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM current_segments))::BIGINT
FROM decoded_views WHERE valid
