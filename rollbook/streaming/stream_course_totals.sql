-- The grading progress once all grades and items have arrived.
-- uses: source_grades
SELECT snapshot_at, course_id, count(finalgrade) AS graded, count(*) - count(finalgrade) AS ungraded,
       sum(finalgrade)::DECIMAL(20, 5) AS grade_sum
FROM source_grades
WHERE user_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY ALL
