-- Rows removed by the room removal requests: the rooms and every student in them.
SELECT 'rooms' AS source, CAST(id AS INTEGER) AS id, CAST(id AS INTEGER) AS room
FROM kept_rooms WHERE id IN (SELECT room_id FROM room_removals)
UNION ALL
SELECT 'students', CAST(id AS INTEGER), CAST(room AS INTEGER)
FROM kept_students WHERE room IN (SELECT id FROM kept_rooms WHERE id IN (SELECT room_id FROM room_removals))
