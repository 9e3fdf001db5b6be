-- The users after all snapshots.
-- uses: checked_users
SELECT id, firstname, lastname, email, city
FROM (FROM wh_users UNION ALL BY NAME FROM checked_users WHERE fault IS NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_at DESC NULLS LAST) = 1
