WITH {{kept_lines}}, {{parsed_lines}},
rating_input AS (SELECT * FROM rating_messages), {{decoded_ratings}},
lines AS (
  SELECT user_id, movie_id, rating, false AS from_topic FROM parsed_lines WHERE valid
  QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY CASE WHEN regexp_full_match(string_split(value, ',')[4], '[0-9]+')
                  THEN TRY_CAST(string_split(value, ',')[4] AS BIGINT) END DESC NULLS LAST, line_id DESC) = 1
),
events AS (
  SELECT user_id, item_id AS movie_id, rating, true AS from_topic FROM decoded_ratings WHERE valid
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY arrival DESC, "partition" DESC, "offset" DESC) = 1
)
FROM events UNION ALL FROM lines l WHERE NOT EXISTS (FROM events e WHERE e.user_id = l.user_id AND e.movie_id = l.movie_id)
