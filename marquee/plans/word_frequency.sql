SELECT word, count(*)::BIGINT AS n FROM (
  SELECT unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+')) AS word FROM text_lines WHERE value IS NOT NULL
) WHERE word <> '' GROUP BY word
