-- The first of each day's copies of a grade.
-- uses: dated_grades
SELECT * EXCLUDE (day), count(*) OVER same AS copies
FROM dated_grades
WINDOW same AS (PARTITION BY user_id, course_id, grade, day)
QUALIFY id = min(id) OVER same
