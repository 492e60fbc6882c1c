-- Sections of every valid report run, each holding its report with ages on the run's day.
WITH valid AS (
  SELECT run_id, as_of, reports FROM report_runs
  WHERE output_format IN ('json', 'xml')
    AND len(list_filter(reports, lambda x: x NOT IN ('by_students', 'by_minimal_average_age',
                                                      'by_age_difference', 'that_have_both_sex_students'))) = 0
),
sections AS (
  SELECT run_id, as_of, CAST(generate_subscripts(reports, 1) - 1 AS INTEGER) AS section, unnest(reports) AS report FROM valid
),
days AS (SELECT DISTINCT as_of FROM valid),
ages AS (
  SELECT d.as_of, s.room, s.sex,
         (CAST(strftime(d.as_of, '%Y%m%d') AS BIGINT) * 1000000 - CAST(strftime(s.birthday, '%Y%m%d%H%M%S') AS BIGINT)) // 10000000000 AS age
  FROM kept_students s, days d
),
stats AS (
  SELECT d.as_of, CAST(r.id AS INTEGER) AS room_id, r.name AS room_name,
         CAST(count(a.room) AS BIGINT) AS n, avg(a.age) AS mean_age,
         CAST(max(a.age) - min(a.age) AS BIGINT) AS age_difference,
         CAST(count(a.room) FILTER (WHERE a.sex = 'F') AS BIGINT) AS female,
         CAST(count(a.room) FILTER (WHERE a.sex = 'M') AS BIGINT) AS male
  FROM kept_rooms r CROSS JOIN days d LEFT JOIN ages a ON a.room = r.id AND a.as_of = d.as_of
  GROUP BY d.as_of, r.id, r.name
),
rows AS (
  SELECT as_of, 'by_students' AS report, room_id, room_name, n AS number_of_students,
         CAST(NULL AS BIGINT) AS average_age, CAST(NULL AS BIGINT) AS age_difference,
         CAST(NULL AS VARCHAR) AS female_students_number, CAST(NULL AS VARCHAR) AS male_students_number
  FROM stats
  UNION ALL
  SELECT as_of, 'by_minimal_average_age', room_id, room_name, NULL, avg_r, NULL, NULL, NULL FROM (
    SELECT *, CAST(floor(mean_age + 0.5) AS BIGINT) AS avg_r,
           row_number() OVER (PARTITION BY as_of ORDER BY floor(mean_age + 0.5), room_id) AS rk
    FROM stats WHERE n > 0) WHERE rk <= 6
  UNION ALL
  SELECT as_of, 'by_age_difference', room_id, room_name, NULL, NULL, age_difference, NULL, NULL FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY age_difference DESC NULLS LAST, room_id) AS rk
    FROM stats) WHERE rk <= 5
  UNION ALL
  SELECT as_of, 'that_have_both_sex_students', room_id, room_name, n, NULL, NULL, format('{:,}', female), format('{:,}', male)
  FROM stats WHERE female > 0 AND male > 0
)
SELECT s.run_id, s.section, s.report, r.room_id, r.room_name, r.number_of_students, r.average_age,
       r.age_difference, r.female_students_number, r.male_students_number
FROM sections s JOIN rows r ON r.as_of = s.as_of AND r.report = s.report
