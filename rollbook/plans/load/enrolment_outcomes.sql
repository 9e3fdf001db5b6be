-- What the whole daily load does with each source enrolment.
-- uses: source_enrolments, checked_users, checked_courses
SELECT *, CASE
    WHEN user_id NOT IN (SELECT id FROM wh_users) AND NOT EXISTS (
      FROM checked_users u WHERE u.id = user_id AND fault IS NULL AND u.snapshot_at <= e.snapshot_at
    ) THEN 'skipped'
    WHEN course_id NOT IN (SELECT id FROM wh_courses) AND NOT EXISTS (
      FROM checked_courses c WHERE c.id = course_id AND fault IS NULL AND c.snapshot_at <= e.snapshot_at
    ) THEN 'rejected'
    ELSE 'loaded'
  END AS outcome
FROM source_enrolments e
