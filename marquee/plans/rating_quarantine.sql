WITH {{kept_lines}}, {{parsed_lines}}
SELECT line_id, file, line_no, value AS raw,
       CASE WHEN len(string_split(value, ',')) < 3 THEN 'too_few_fields'
            WHEN NOT COALESCE(regexp_full_match(string_split(value, ',')[1], '-?[0-9]+')
                              AND TRY_CAST(string_split(value, ',')[1] AS BIGINT) IS NOT NULL, false) THEN 'bad_user'
            WHEN NOT COALESCE(regexp_full_match(string_split(value, ',')[2], '-?[0-9]+')
                              AND TRY_CAST(string_split(value, ',')[2] AS BIGINT) IS NOT NULL, false) THEN 'bad_movie'
            ELSE 'bad_rating' END AS reason
FROM parsed_lines WHERE NOT valid
