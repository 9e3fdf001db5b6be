-- The statistics of every course's current grades.
-- uses: current_grades
SELECT id AS course_id, fullname AS course_name, count(grade) AS graded, min(grade) AS min_grade,
       max(grade) AS max_grade, avg(grade) AS mean_grade, median(grade::DOUBLE) AS median_grade,
       stddev_samp(grade) AS stddev_grade
FROM wh_courses LEFT JOIN current_grades g ON g.course_id = id
GROUP BY id, fullname
