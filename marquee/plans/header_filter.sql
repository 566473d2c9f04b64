WITH {{kept_lines}}
SELECT line_id, file, line_no, value FROM kept_lines
