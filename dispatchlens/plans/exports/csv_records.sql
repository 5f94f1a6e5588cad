-- Shared expressions: the usable export files, their records, and each record's typed fields.
required(file_name, column_name, kind) AS (
  VALUES ('orders.csv', 'order_id', 'bigint'), ('orders.csv', 'device_id', 'bigint'),
         ('orders.csv', 'order_creation_time', 'time'),
         ('polling.csv', 'device_id', 'bigint'), ('polling.csv', 'creation_time', 'time'),
         ('polling.csv', 'status_code', 'int'), ('polling.csv', 'error_code', 'text'),
         ('connectivity_status.csv', 'device_id', 'bigint'),
         ('connectivity_status.csv', 'creation_time', 'time'),
         ('connectivity_status.csv', 'status', 'text')
), file_lines AS (
  SELECT file_id, file_name,
         string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
  FROM export_files
), lines AS (
  SELECT file_id, file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS raw_line
  FROM file_lines
), split_lines AS (
  SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw_fields
  FROM lines WHERE raw_line <> ''
), raw_cells AS (
  SELECT file_id, file_name, line_no, len(raw_fields) AS width,
         generate_subscripts(raw_fields, 1) AS position, unnest(raw_fields) AS raw
  FROM split_lines WHERE array_to_string(raw_fields, ',') = raw_line
), cells AS (
  SELECT *, if(starts_with(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)
              AS text
  FROM raw_cells
), header_cells AS (
  SELECT c.file_id, c.file_name, c.width, c.position, c.text AS column_name,
         if(c.position = min(c.position) OVER (PARTITION BY c.file_id, c.text), r.kind, NULL)
           AS kind
  FROM cells c LEFT JOIN required r ON r.file_name = c.file_name AND r.column_name = c.text
  WHERE c.line_no = 1
), usable AS (
  SELECT file_id FROM header_cells GROUP BY file_id, file_name
  HAVING count(kind) = if(file_name = 'polling.csv', 4, 3)
), record_cells AS (
  SELECT c.file_id, c.line_no, c.position, h.column_name, h.kind,
         if(c.text IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, c.text) AS text
  FROM cells c JOIN header_cells h USING (file_id, width, position)
  WHERE c.line_no > 1
), typed_cells AS (
  SELECT *,
         CASE WHEN NOT regexp_full_match(text, '-?[0-9]+(\.0)?') THEN NULL
              WHEN kind = 'bigint' THEN try_cast(split_part(text, '.', 1) AS BIGINT)
              WHEN kind = 'int' THEN try_cast(split_part(text, '.', 1) AS INT) END AS number,
         CASE WHEN kind = 'time' AND NOT starts_with(text, '0000') AND regexp_full_match(
                text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
              THEN try_cast(text AS TIMESTAMP) END AS time
  FROM record_cells
), records AS (
  SELECT l.file_id, l.line_no, l.file_name, l.raw_line,
         max(number) FILTER (column_name = 'order_id') AS order_id,
         max(number) FILTER (column_name = 'device_id') AS device_id,
         max(time) AS record_time,
         (max(number) FILTER (column_name = 'status_code'))::INT AS status_code,
         max(text) FILTER (kind = 'text') AS label,
         first(text ORDER BY position) FILTER (column_name = 'note') AS note,
         CASE WHEN count(position) = 0 THEN 'bad_shape'
              WHEN count(text) FILTER (kind IN ('int', 'bigint')) > count(number) THEN 'bad_integer'
              WHEN count(text) FILTER (kind = 'time') > count(time) THEN 'bad_time'
              WHEN l.file_name = 'orders.csv'
                   AND count(number) FILTER (column_name = 'order_id') = 0
              THEN 'no_order_id' END AS reason
  FROM split_lines l
  JOIN usable u ON u.file_id = l.file_id
  LEFT JOIN typed_cells c ON c.file_id = l.file_id AND c.line_no = l.line_no
  WHERE l.line_no > 1
  GROUP BY 1, 2, 3, 4
), good AS (
  FROM records WHERE reason IS NULL
)
