-- The five tables of a new warehouse.
SELECT 'users' AS table_name, 'id,firstname,lastname,email,city' AS column_names,
       count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM wh_users
UNION ALL
SELECT 'courses', 'id,fullname,shortname,category,visible,startdate,enddate,summary,timecreated',
       count(*), min(id), max(id)
FROM wh_courses
UNION ALL
SELECT 'roles', 'id,name,shortname,description,sortorder,archetype', 3, 1, 5
UNION ALL
SELECT 'enrolment_history', 'id,user_id,course_id,role_id,last_access,updated_at', count(*), min(id), max(id)
FROM wh_enrolment_history
UNION ALL
SELECT 'grade_history', 'id,user_id,course_id,grade,updated_at', count(*), min(id), max(id)
FROM wh_grade_history
