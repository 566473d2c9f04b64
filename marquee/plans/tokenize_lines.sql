WITH split_lines AS (
  SELECT "partition", "offset",
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines WHERE value IS NOT NULL
)
SELECT "partition", "offset", (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token FROM split_lines
