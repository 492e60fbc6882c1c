-- The five rooms with the widest age range, empty rooms last; ties broken by room id.
WITH ages AS (
  SELECT room, (20211218000000 - CAST(strftime(birthday, '%Y%m%d%H%M%S') AS BIGINT)) // 10000000000 AS age
  FROM kept_students
)
SELECT CAST(r.id AS INTEGER) AS room_id, r.name AS room_name,
       CAST(max(a.age) - min(a.age) AS BIGINT) AS age_difference
FROM kept_rooms r LEFT JOIN ages a ON a.room = r.id
GROUP BY r.id, r.name
ORDER BY age_difference DESC NULLS LAST, room_id
LIMIT 5
