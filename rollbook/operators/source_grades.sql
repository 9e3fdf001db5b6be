-- Each snapshot's distinct course totals, as given and with two decimals.
SELECT DISTINCT g.snapshot_at, userid AS user_id, courseid AS course_id, itemid AS item_id, finalgrade,
       round(finalgrade, 2) AS grade
FROM src_grades g
JOIN src_grade_items i ON i.snapshot_at = g.snapshot_at AND i.id = g.itemid
WHERE itemtype = 'course'
