-- The four reports as one long table tagged with the report name.
WITH ages AS (
  SELECT room, sex, (20211218000000 - CAST(strftime(birthday, '%Y%m%d%H%M%S') AS BIGINT)) // 10000000000 AS age
  FROM kept_students
),
stats AS (
  SELECT CAST(r.id AS INTEGER) AS room_id, r.name AS room_name,
         CAST(count(a.room) AS BIGINT) AS n, avg(a.age) AS mean_age,
         CAST(max(a.age) - min(a.age) AS BIGINT) AS age_difference,
         CAST(count(a.room) FILTER (WHERE a.sex = 'F') AS BIGINT) AS female,
         CAST(count(a.room) FILTER (WHERE a.sex = 'M') AS BIGINT) AS male
  FROM kept_rooms r LEFT JOIN ages a ON a.room = r.id
  GROUP BY r.id, r.name
)
SELECT 'by_students' AS report, room_id, room_name, n AS number_of_students,
       CAST(NULL AS BIGINT) AS average_age, CAST(NULL AS BIGINT) AS age_difference,
       CAST(NULL AS VARCHAR) AS female_students_number, CAST(NULL AS VARCHAR) AS male_students_number
FROM stats
UNION ALL
SELECT * FROM (
  SELECT 'by_minimal_average_age', room_id, room_name, CAST(NULL AS BIGINT),
         CAST(floor(mean_age + 0.5) AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM stats WHERE n > 0 ORDER BY floor(mean_age + 0.5), room_id LIMIT 6)
UNION ALL
SELECT * FROM (
  SELECT 'by_age_difference', room_id, room_name, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
         age_difference, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM stats ORDER BY age_difference DESC NULLS LAST, room_id LIMIT 5)
UNION ALL
SELECT 'that_have_both_sex_students', room_id, room_name, n, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
       format('{:,}', female), format('{:,}', male)
FROM stats WHERE female > 0 AND male > 0
