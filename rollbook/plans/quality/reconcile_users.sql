-- The differences between the stored users and the newest snapshot.
WITH newest AS (
  SELECT DISTINCT * FROM src_users WHERE snapshot_at = (SELECT max(snapshot_at) FROM src_users)
), compared AS (
  SELECT id,
         concat_ws(',', if(w.firstname IS DISTINCT FROM s.firstname, 'firstname', NULL),
                        if(w.lastname IS DISTINCT FROM s.lastname, 'lastname', NULL),
                        if(w.email IS DISTINCT FROM s.email, 'email', NULL),
                        if(w.city IS DISTINCT FROM s.city, 'city', NULL)) AS changed,
         CASE WHEN w.id IS NULL THEN if(deleted = 0, 'not_loaded', NULL)
              WHEN s.id IS NULL THEN 'vanished'
              WHEN deleted IS DISTINCT FROM 0 THEN 'inactive'
              WHEN changed <> '' THEN 'differs' END AS status
  FROM wh_users w FULL JOIN newest s USING (id)
)
SELECT id, status, if(status = 'differs', changed, NULL) AS changed_columns FROM compared WHERE status IS NOT NULL
