-- The suggestions for 'A VAL'.
-- uses: folded_users
SELECT id, name FROM folded_users WHERE folded LIKE '%a val%' ORDER BY id LIMIT 10
