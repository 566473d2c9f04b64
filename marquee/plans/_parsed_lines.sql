parsed_lines AS (
  SELECT line_id, file, line_no, value,
         CASE WHEN ok THEN u END AS user_id,
         CASE WHEN ok THEN m END AS movie_id,
         CASE WHEN ok THEN r END AS rating,
         ok AS valid
  FROM (
    SELECT *, COALESCE(
             len(parts) >= 3
             AND regexp_full_match(parts[1], '-?[0-9]+') AND u IS NOT NULL
             AND regexp_full_match(parts[2], '-?[0-9]+') AND m IS NOT NULL
             AND regexp_full_match(parts[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             AND isfinite(r), false) AS ok
    FROM (
      SELECT *, TRY_CAST(parts[1] AS BIGINT) AS u, TRY_CAST(parts[2] AS BIGINT) AS m,
             TRY_CAST(parts[3] AS DOUBLE) AS r
      FROM (SELECT *, string_split(value, ',') AS parts FROM kept_lines)
    )
  )
)
