-- Every course's current grades in bands of ten.
-- uses: current_grades
SELECT course_id,
       CASE WHEN grade < 0 THEN -1 WHEN grade = 100 THEN 9 WHEN grade > 100 THEN 10
            ELSE floor(grade)::INTEGER // 10 END AS band,
       count(*) AS students, count(*) / sum(count(*)) OVER (PARTITION BY course_id) AS share
FROM current_grades
GROUP BY course_id, band
