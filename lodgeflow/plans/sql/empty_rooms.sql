-- Rooms that no stored student belongs to.
SELECT CAST(r.id AS INTEGER) AS room_id, r.name AS room_name
FROM kept_rooms r
WHERE NOT EXISTS (SELECT 1 FROM kept_students s WHERE s.room = r.id)
