-- Female and male counts of every room as numbers.
SELECT CAST(r.id AS INTEGER) AS room_id, r.name AS room_name,
       CAST(count(s.room) AS BIGINT) AS number_of_students,
       CAST(count(s.room) FILTER (WHERE s.sex = 'F') AS BIGINT) AS female,
       CAST(count(s.room) FILTER (WHERE s.sex = 'M') AS BIGINT) AS male
FROM kept_rooms r LEFT JOIN kept_students s ON s.room = r.id
GROUP BY r.id, r.name
