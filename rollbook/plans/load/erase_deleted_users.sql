-- What is removed for each user whose newest source row is flagged deleted.
SELECT id AS user_id, id IN (SELECT id FROM wh_users) AS had_user_row,
       (SELECT count(*) FROM wh_enrolment_history h WHERE h.user_id = u.id) AS enrolment_rows,
       (SELECT count(*) FROM wh_grade_history h WHERE h.user_id = u.id) AS grade_rows
FROM (FROM src_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_at DESC) = 1) u
WHERE deleted = 1
