-- What the whole daily load does with each course total of a snapshot that has enrolments.
-- uses: source_grades, enrolment_outcomes
WITH loaded AS (FROM enrolment_outcomes WHERE outcome = 'loaded')
SELECT *, CASE
    WHEN abs(grade) <= 999.99
     AND (user_id IN (SELECT user_id FROM wh_enrolment_history)
          OR EXISTS (FROM loaded e WHERE e.user_id = g.user_id AND e.snapshot_at <= g.snapshot_at))
     AND (course_id IN (SELECT course_id FROM wh_enrolment_history)
          OR EXISTS (FROM loaded e WHERE e.course_id = g.course_id AND e.snapshot_at <= g.snapshot_at))
    THEN 'loaded' ELSE 'rejected'
  END AS outcome
FROM source_grades g
WHERE snapshot_at IN (SELECT snapshot_at FROM enrolment_outcomes)
