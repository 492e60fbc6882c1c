-- Rooms with at least one female and one male student; counts written with thousands commas.
SELECT CAST(r.id AS INTEGER) AS room_id, r.name AS room_name,
       CAST(count(*) AS BIGINT) AS number_of_students,
       format('{:,}', CAST(count(*) FILTER (WHERE s.sex = 'F') AS BIGINT)) AS female_students_number,
       format('{:,}', CAST(count(*) FILTER (WHERE s.sex = 'M') AS BIGINT)) AS male_students_number
FROM kept_rooms r JOIN kept_students s ON s.room = r.id
GROUP BY r.id, r.name
HAVING count(*) FILTER (WHERE s.sex = 'F') > 0 AND count(*) FILTER (WHERE s.sex = 'M') > 0
ORDER BY room_id
