-- One row per user, course and role after merging all snapshots in.
-- uses: checked_enrolments
WITH target AS (
  FROM wh_enrolment_history
  QUALIFY row_number() OVER (PARTITION BY user_id, course_id, role_id ORDER BY updated_at DESC, id DESC) = 1
)
SELECT user_id, course_id, role_id,
       if(bool_or(last_access IS NULL), NULL, max(last_access)) AS last_access,
       coalesce(max(snapshot_at), max(updated_at)) AS updated_at
FROM (FROM target UNION ALL BY NAME FROM checked_enrolments WHERE reason IS NULL)
GROUP BY user_id, course_id, role_id
