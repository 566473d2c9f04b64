WITH {{kept_lines}}, {{parsed_lines}}
SELECT line_id, user_id, movie_id, rating, valid FROM parsed_lines
