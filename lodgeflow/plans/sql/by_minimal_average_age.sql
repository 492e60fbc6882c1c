-- The six occupied rooms with the lowest rounded mean age; ties broken by room id.
WITH ages AS (
  SELECT room, (20211218000000 - CAST(strftime(birthday, '%Y%m%d%H%M%S') AS BIGINT)) // 10000000000 AS age
  FROM kept_students
)
SELECT CAST(r.id AS INTEGER) AS room_id, r.name AS room_name,
       CAST(floor(avg(a.age) + 0.5) AS BIGINT) AS average_age
FROM kept_rooms r JOIN ages a ON a.room = r.id
GROUP BY r.id, r.name
ORDER BY average_age, room_id
LIMIT 6
