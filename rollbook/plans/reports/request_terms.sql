-- What each valid request searches, and its term as searches compare it.
-- uses: latin_accents
SELECT request_id, action_name,
       CASE WHEN action_name = 'autocomplete' THEN search_type
            WHEN action_name = 'grades_by_user' THEN 'user'
            WHEN action_name IN ('users_by_course', 'all_courses', 'all_students_by_course', 'all_grades_by_course')
            THEN 'course'
       END AS entity,
       (SELECT translate(lower(coalesce(if(action_name = 'all_courses', '', r.term), '')), accented, plain)
        FROM latin_accents) AS term
FROM report_requests r
WHERE entity IN ('user', 'course')
