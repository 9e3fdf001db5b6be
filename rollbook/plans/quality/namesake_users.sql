-- The users whose names compare as equal.
-- uses: folded_users
SELECT id, name, min(id) OVER same_name AS group_id, count(*) OVER same_name AS group_size
FROM folded_users
WINDOW same_name AS (PARTITION BY folded)
QUALIFY group_size > 1
