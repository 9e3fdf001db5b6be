-- The changes to user details between snapshots.
WITH details AS (
  SELECT DISTINCT id, snapshot_at, unnest(['firstname', 'lastname', 'email', 'city', 'deleted']) AS column_name,
         unnest([firstname, lastname, email, city, deleted::VARCHAR]) AS new_value
  FROM src_users
)
SELECT id, snapshot_at, column_name, lag(new_value) OVER by_snapshot AS old_value, new_value
FROM details
WINDOW by_snapshot AS (PARTITION BY id, column_name ORDER BY snapshot_at)
QUALIFY row_number() OVER by_snapshot > 1 AND old_value IS DISTINCT FROM new_value
