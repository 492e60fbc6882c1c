-- Every stored room with its number of students; empty rooms give 0.
SELECT CAST(r.id AS INTEGER) AS room_id, r.name AS room_name,
       CAST(count(s.room) AS BIGINT) AS number_of_students
FROM kept_rooms r LEFT JOIN kept_students s ON s.room = r.id
GROUP BY r.id, r.name
