-- The enrolments without a course context behind them.
-- uses: source_assignments
SELECT snapshot_at, user_id, course_id, role_id, context_id, context_level
FROM source_assignments
WINDOW enrolment AS (PARTITION BY snapshot_at, user_id, course_id, role_id)
QUALIFY context_id = min(context_id) OVER enrolment AND count(*) FILTER (context_level = 50) OVER enrolment = 0
