SELECT 'wordsOut' AS topic, NULL::VARCHAR AS key, value FROM text_lines WHERE value IS NOT NULL
