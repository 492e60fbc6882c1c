-- Room feed converted to stored types, one row per seq, with the names of failing fields.
WITH d AS (SELECT DISTINCT ON (seq) seq, batch_id, id, name FROM room_records ORDER BY seq),
c AS (
  SELECT seq, batch_id, id AS id_text, name AS name_text,
         CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS INTEGER) END AS id_value
  FROM d
)
SELECT seq, batch_id, id_value AS id,
       name_text AS name,
       list_filter([
         CASE WHEN id_text IS NOT NULL AND id_value IS NULL THEN 'id' END,
         CASE WHEN length(name_text) > 10 THEN 'name' END
       ], lambda x: x IS NOT NULL) AS invalid
FROM c
