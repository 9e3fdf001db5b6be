-- The rosters once the whole history has arrived.
-- uses: current_students
SELECT course_id, user_id, last_access, updated_at FROM current_students
