WITH
-- include plans/exports/csv_records.sql
, good_cells AS (
  SELECT c.* FROM record_cells c JOIN good g ON g.file_id = c.file_id AND g.line_no = c.line_no
)
SELECT h.file_id, h.position::INT AS position, h.column_name,
       CASE WHEN h.kind = 'time' THEN 'timestamp'
            WHEN count(text) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+'))
                 AND count(try_cast(text AS BIGINT)) = count(text) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(text IN ('True', 'False')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(text) AS present_values, count(line_no) - count(text) AS missing_values
FROM header_cells h
JOIN usable u ON u.file_id = h.file_id
LEFT JOIN good_cells c ON c.file_id = h.file_id AND c.position = h.position
GROUP BY h.file_id, h.position, h.column_name, h.kind
