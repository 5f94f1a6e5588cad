WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS text_no, doc_id, item_id,
    regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark)
), runs AS MATERIALIZED (
  SELECT *, string_agg(word || ' ', '') OVER ten AS phrase, count(*) OVER ten AS width
  FROM (SELECT text_no, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts)
  WINDOW ten AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hit_words AS (
  SELECT doc.text_no, item.item_id, unnest(range(doc.place, doc.place + item.width)) AS place
  FROM runs doc JOIN runs item ON doc.word = item.word AND starts_with(doc.phrase, item.phrase)
  WHERE doc.item_id IS NULL AND item.item_id IS NOT NULL AND (item.width = 10 OR item.place = 1)
), hits AS (
  SELECT text_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
  FROM hit_words GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(items, '')) AS items_sha256, hits.text_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON texts.text_no = hits.text_no
WHERE item_id IS NULL
