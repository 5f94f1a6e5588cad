WITH
-- include plans/exports/csv_records.sql
, named_columns AS (
  SELECT h.* FROM header_cells h JOIN usable USING (file_id) WHERE column_name <> ''
  QUALIFY position = min(position) OVER (PARTITION BY file_id, column_name)
), kept AS (
  SELECT file_id, line_no FROM typed_cells JOIN usable USING (file_id)
  WHERE kind = 'time' AND (text IS NULL OR time IS NOT NULL)
), kept_cells AS (
  SELECT h.file_name, h.column_name, h.kind, c.line_no, c.text, c.time
  FROM named_columns h
  LEFT JOIN (FROM typed_cells JOIN kept USING (file_id, line_no)) c USING (file_id, position)
), types AS (
  SELECT file_name, column_name,
         CASE WHEN bool_or(kind = 'time') THEN 'timestamp'
              WHEN count(text) = 0 THEN 'empty'
              WHEN bool_and(regexp_full_match(text, '-?[0-9]+'))
                   AND count(try_cast(text AS BIGINT)) = count(text) THEN 'bigint'
              WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
              WHEN bool_and(text IN ('True', 'False')) THEN 'boolean'
              ELSE 'string' END AS column_type,
         max(count(line_no)) OVER (PARTITION BY file_name) AS row_count
  FROM kept_cells GROUP BY file_name, column_name
), stored AS (
  SELECT *, if(column_type IN ('bigint', 'double'), try_cast(text AS DOUBLE), NULL) AS number
  FROM kept_cells JOIN types USING (file_name, column_name)
)
SELECT file_name, column_name, column_type, row_count, row_count - count(text) AS null_values,
       CASE column_type WHEN 'timestamp' THEN count(DISTINCT time)
                        WHEN 'bigint' THEN count(DISTINCT try_cast(text AS BIGINT))
                        WHEN 'double' THEN count(DISTINCT number)
                        ELSE count(DISTINCT text) END AS distinct_values,
       min(number) AS min_number, max(number) AS max_number
FROM stored GROUP BY file_name, column_name, column_type, row_count
