-- The enrolments that the warehouse would refuse.
-- uses: checked_enrolments
SELECT snapshot_at, user_id, course_id, role_id, reason FROM checked_enrolments WHERE reason IS NOT NULL
