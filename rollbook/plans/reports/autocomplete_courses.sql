-- The suggestions for 'integra_ao'.
-- uses: folded_courses
SELECT id, name FROM folded_courses WHERE folded LIKE '%integra_ao%' ORDER BY id LIMIT 10
