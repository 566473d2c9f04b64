kept_lines AS (
  SELECT line_id, file, line_no, v AS value
  FROM (SELECT line_id, file, line_no, regexp_replace(value, '\r$', '') AS v FROM rating_lines)
  WHERE v <> 'userId,movieId,rating,timestamp'
)
