-- Student feed converted to stored types, one row per seq, with the names of failing fields.
WITH d AS (SELECT DISTINCT ON (seq) seq, batch_id, id, name, birthday, sex, room FROM student_records ORDER BY seq),
p AS (
  SELECT *,
         regexp_full_match(birthday, '([0-9]{4})-([0-9]{2})-([0-9]{2})([T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?)?') AS b_ok,
         TRY_CAST(substr(birthday, 1, 4) AS INTEGER) AS b_y,
         TRY_CAST(substr(birthday, 12, 2) AS INTEGER) AS b_h,
         TRY_CAST(substr(birthday, 15, 2) AS INTEGER) AS b_mi,
         TRY_CAST(substr(birthday, 18, 2) AS INTEGER) AS b_s,
         substr(birthday, 21, 1) AS b_f
  FROM d
),
c AS (
  SELECT seq, batch_id, id AS id_text, name AS name_text, birthday AS b_text, sex AS sex_text, room AS room_text,
         CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS INTEGER) END AS id_value,
         CASE WHEN regexp_full_match(room, '[+-]?[0-9]+') THEN TRY_CAST(room AS INTEGER) END AS room_value,
         CASE WHEN upper(sex) IN ('M', 'F') THEN upper(sex) END AS sex_value,
         CASE WHEN b_ok AND b_y >= 1 AND coalesce(b_h, 0) < 24 AND coalesce(b_mi, 0) < 60 AND coalesce(b_s, 0) < 60
              THEN TRY_CAST(substr(birthday, 1, 10) || ' ' || CASE WHEN length(birthday) > 10 THEN substr(birthday, 12, 8) ELSE '00:00:00' END AS TIMESTAMP)
                   + CASE WHEN b_f >= '5' THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END
         END AS b_value
  FROM p
)
SELECT seq, batch_id, id_value AS id,
       CASE WHEN name_text <> '' THEN name_text END AS name,
       b_value AS birthday, sex_value AS sex, room_value AS room,
       list_filter([
         CASE WHEN id_text IS NOT NULL AND id_value IS NULL THEN 'id' END,
         CASE WHEN name_text = '' OR length(name_text) > 100 THEN 'name' END,
         CASE WHEN b_text IS NOT NULL AND b_value IS NULL THEN 'birthday' END,
         CASE WHEN sex_text IS NOT NULL AND sex_value IS NULL THEN 'sex' END,
         CASE WHEN room_text IS NOT NULL AND room_value IS NULL THEN 'room' END
       ], lambda x: x IS NOT NULL) AS invalid
FROM c
