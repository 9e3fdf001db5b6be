-- The courses chained together by sharing a fifth of their students.
-- uses: current_students, course_overlap
WITH RECURSIVE links AS (
  SELECT unnest([course_a, course_b]) AS a, unnest([course_b, course_a]) AS b
  FROM course_overlap
  WHERE 5 * shared_students >= students_a + students_b - shared_students
), sizes AS (
  SELECT course_id, count(*) AS students FROM current_students GROUP BY course_id
), reached AS (
  SELECT course_id, course_id AS origin FROM sizes
  UNION SELECT b, origin FROM reached JOIN links ON a = course_id WHERE origin < b
)
SELECT course_id, students, min(origin) AS community_id, count(*) OVER (PARTITION BY min(origin)) AS community_size
FROM sizes JOIN reached USING (course_id)
GROUP BY course_id, students
