-- The users or courses that each valid request's term matches.
-- uses: request_terms, folded_users, folded_courses
WITH names AS (
  SELECT 'user' AS entity, id, name, folded FROM folded_users
  UNION ALL SELECT 'course', id, name, folded FROM folded_courses
)
SELECT request_id, action_name, id, name
FROM request_terms JOIN names USING (entity)
WHERE folded LIKE '%' || term || '%' ESCAPE '\'
