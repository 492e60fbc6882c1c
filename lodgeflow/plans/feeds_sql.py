"""Reference SQL (DuckDB dialect) for the feed checks, built on the conversion SQL.

Folded names use ``strip_accents(lower(name))``, which equals Unicode case
folding with marks removed for the Latin and Cyrillic names the feeds carry.
"""

from __future__ import annotations

from lodgeflow.plans.sql import reference_sql

_ROOMS = reference_sql("coerce_room_records")
_STUDENTS = reference_sql("coerce_student_records")

ABORTED_BATCHES = f"""
WITH rc AS ({_ROOMS}
), sc AS ({_STUDENTS}
)
SELECT 'rooms' AS source, batch_id, CAST(sum(len(invalid)) AS BIGINT) AS invalid_values, min(seq) AS first_seq
FROM rc WHERE len(invalid) > 0 GROUP BY batch_id
UNION ALL
SELECT 'students', batch_id, CAST(sum(len(invalid)) AS BIGINT), min(seq)
FROM sc WHERE len(invalid) > 0 GROUP BY batch_id
"""

DUPLICATE_STUDENT_IDS = f"""
WITH sc AS ({_STUDENTS}
), per_id AS (
  SELECT id, count(*) AS feed_rows, min(seq) AS first_seq FROM sc WHERE id IS NOT NULL GROUP BY id
)
SELECT p.id, CAST(p.feed_rows AS BIGINT) AS feed_rows,
       EXISTS (SELECT 1 FROM kept_students k WHERE k.id = p.id) AS in_kept, p.first_seq
FROM per_id p
WHERE p.feed_rows >= 2 OR EXISTS (SELECT 1 FROM kept_students k WHERE k.id = p.id)
"""

PRIMARY_KEY_FIRST_WINS = f"""
WITH sc AS ({_STUDENTS}
)
SELECT DISTINCT ON (id) id, seq, name, birthday, sex, room
FROM sc
WHERE len(invalid) = 0 AND id IS NOT NULL AND name IS NOT NULL AND birthday IS NOT NULL
  AND sex IS NOT NULL AND room IS NOT NULL
ORDER BY id, seq
"""

SKIP_EXISTING_KEYS = f"""
WITH rc AS ({_ROOMS}
), sc AS ({_STUDENTS}
)
SELECT 'students' AS source, seq, 'id' AS matched
FROM sc WHERE id IN (SELECT id FROM kept_students)
UNION ALL
SELECT 'rooms', seq,
       CASE WHEN id IN (SELECT id FROM kept_rooms) THEN 'id' ELSE 'name' END
FROM rc
WHERE id IN (SELECT id FROM kept_rooms)
   OR strip_accents(lower(name)) IN (SELECT strip_accents(lower(name)) FROM kept_rooms)
"""

ROOM_NAME_COLLISIONS = """
WITH names AS (
  SELECT name FROM kept_rooms
  UNION
  SELECT name FROM room_records WHERE name IS NOT NULL AND length(name) <= 10
), keyed AS (
  SELECT name, strip_accents(lower(name)) AS k FROM names
), groups AS (
  SELECT k, count(*) AS spellings, min(name COLLATE C) AS group_first FROM keyed GROUP BY k HAVING count(*) >= 2
)
SELECT keyed.name, groups.group_first, CAST(groups.spellings AS BIGINT) AS spellings
FROM keyed JOIN groups USING (k)
"""
