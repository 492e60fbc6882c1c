-- Per-room count, exact mean age, youngest and oldest age, female and male counts.
WITH ages AS (
  SELECT room, sex, (20211218000000 - CAST(strftime(birthday, '%Y%m%d%H%M%S') AS BIGINT)) // 10000000000 AS age
  FROM kept_students
)
SELECT CAST(r.id AS INTEGER) AS room_id, r.name AS room_name,
       CAST(count(a.room) AS BIGINT) AS number_of_students,
       CAST(avg(a.age) AS DOUBLE) AS mean_age,
       CAST(min(a.age) AS BIGINT) AS min_age, CAST(max(a.age) AS BIGINT) AS max_age,
       CAST(count(a.room) FILTER (WHERE a.sex = 'F') AS BIGINT) AS female,
       CAST(count(a.room) FILTER (WHERE a.sex = 'M') AS BIGINT) AS male
FROM kept_rooms r LEFT JOIN ages a ON a.room = r.id
GROUP BY r.id, r.name
