-- The course totals that the warehouse would refuse.
-- uses: checked_grades
SELECT snapshot_at, item_id, user_id, course_id, finalgrade, reason FROM checked_grades WHERE reason IS NOT NULL
