-- The assignments added and removed between neighbouring snapshots.
WITH neighbours AS (
  SELECT snapshot_at AS later, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS earlier
  FROM src_role_assignments
  GROUP BY snapshot_at
  QUALIFY earlier IS NOT NULL
), complete AS (
  FROM src_role_assignments WHERE userid IS NOT NULL AND contextid IS NOT NULL AND roleid IS NOT NULL
), in_earlier AS (
  SELECT later AS snapshot_at, userid, contextid, roleid FROM complete JOIN neighbours ON snapshot_at = earlier
), in_later AS (
  SELECT snapshot_at, userid, contextid, roleid FROM complete JOIN neighbours ON snapshot_at = later
)
SELECT *, 'added' AS change FROM (FROM in_later EXCEPT FROM in_earlier)
UNION ALL SELECT *, 'removed' FROM (FROM in_earlier EXCEPT FROM in_later)
