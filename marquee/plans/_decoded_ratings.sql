rating_objects AS (
  SELECT *, CASE WHEN starts_with(tv, '{') AND ends_with(tv, '}') AND json_valid(tv)
                 THEN CASE WHEN len(json_keys(tv)) = len(list_distinct(json_keys(tv))) THEN tv END END AS j
  FROM (SELECT *, trim(value, chr(32) || chr(9) || chr(10) || chr(13)) AS tv FROM rating_input)
),
rating_fields AS (
  SELECT *,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp')
         WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         THEN regexp_extract(value, '"timestamp"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)', 1)
         WHEN json_type(j, '$.timestamp') IN ('BOOLEAN', 'OBJECT', 'ARRAY')
         THEN json_extract(j, '$.timestamp')::VARCHAR END AS f_ts,
    CASE WHEN json_type(j, '$.user') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(j, '$.user') AS DECIMAL(38, 18))) AS BIGINT) END AS f_user,
    CASE WHEN json_type(j, '$.item') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(j, '$.item') AS DECIMAL(38, 18))) AS BIGINT) END AS f_item,
    CASE WHEN json_type(j, '$.rating') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(j, '$.rating') AS DOUBLE) END AS f_rating
  FROM rating_objects
),
decoded_ratings AS (
  SELECT topic, "partition", "offset", key, value, arrival,
         CASE WHEN ok THEN f_ts END AS ts_raw,
         CASE WHEN ok THEN f_user END AS user_id,
         CASE WHEN ok THEN f_item END AS item_id,
         CASE WHEN ok THEN f_rating END AS rating,
         ok AS valid
  FROM (SELECT *, COALESCE(f_ts IS NOT NULL AND f_user IS NOT NULL AND f_item IS NOT NULL
                           AND isfinite(f_rating), false) AS ok FROM rating_fields)
)
