-- Rooms joined to their students, one all-NULL student row per empty room.
SELECT CAST(r.id AS INTEGER) AS room_id, r.name AS room_name,
       CAST(s.id AS INTEGER) AS student_id, s.name AS student_name,
       CAST(s.birthday AS TIMESTAMP) AS birthday, s.sex AS sex
FROM kept_rooms r LEFT JOIN kept_students s ON s.room = r.id
