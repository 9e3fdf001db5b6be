-- The summary of the daily load.
-- uses: source_snapshots, checked_users, checked_courses, enrolment_outcomes, grade_outcomes
WITH outcomes AS (
  SELECT snapshot_at, 'users' AS stage, if(fault IS NULL, 'loaded', 'rejected') AS outcome FROM checked_users
  UNION ALL SELECT snapshot_at, 'courses', if(fault IS NULL, 'loaded', 'rejected') FROM checked_courses
  UNION ALL SELECT snapshot_at, 'enrolments', outcome FROM enrolment_outcomes
  UNION ALL SELECT snapshot_at, 'grades', outcome FROM grade_outcomes
), stages AS (
  SELECT snapshot_at, unnest(['users', 'courses', 'enrolments', 'grades']) AS stage,
         snapshot_at IN (SELECT snapshot_at FROM enrolment_outcomes) AS has_enrolments
  FROM source_snapshots
)
SELECT snapshot_at, stage,
       CASE WHEN stage = 'grades' AND NOT has_enrolments THEN 'not_run'
            WHEN count(outcome) = 0 THEN 'empty' ELSE 'ok' END AS status,
       count(outcome) AS extracted,
       count(*) FILTER (outcome = 'loaded') AS loaded,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'rejected') AS rejected
FROM stages LEFT JOIN outcomes USING (snapshot_at, stage)
GROUP BY snapshot_at, stage, has_enrolments
