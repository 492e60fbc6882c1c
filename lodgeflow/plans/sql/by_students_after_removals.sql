-- Occupancy of the rooms left after the removal requests and their cascade.
SELECT CAST(r.id AS INTEGER) AS room_id, r.name AS room_name, CAST(count(s.room) AS BIGINT) AS number_of_students
FROM kept_rooms r LEFT JOIN kept_students s ON s.room = r.id
WHERE r.id NOT IN (SELECT room_id FROM room_removals)
GROUP BY r.id, r.name
