-- What a strict load does with each course total.
-- uses: checked_grades
SELECT snapshot_at, user_id, course_id, item_id, finalgrade,
       CASE WHEN count(reason) OVER earlier > 0 THEN 'dropped'
            WHEN reason IS NOT NULL THEN 'failed' ELSE 'loaded' END AS outcome
FROM checked_grades
WINDOW earlier AS (
  PARTITION BY snapshot_at
  ORDER BY user_id NULLS LAST, course_id NULLS LAST, item_id, finalgrade NULLS LAST
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
