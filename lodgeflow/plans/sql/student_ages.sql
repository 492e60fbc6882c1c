-- Age in completed years on 2021-12-18, time of day counted.
SELECT CAST(id AS INTEGER) AS id, CAST(room AS INTEGER) AS room,
       CAST((20211218000000 - CAST(strftime(birthday, '%Y%m%d%H%M%S') AS BIGINT)) // 10000000000 AS BIGINT) AS age
FROM kept_students
